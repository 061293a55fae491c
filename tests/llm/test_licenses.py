"""Test license scanning on small, synthetic file trees."""

from __future__ import annotations

import itertools
import math
import posixpath
import random
import re
import textwrap
from collections import Counter

import pytest

from reelrank.llm.__main__ import main
from reelrank.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelrank.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpora import to_multiset, create_corpus_df, generate_text

FILES_SCHEMA = "path STRING, text STRING"
LICENSE_TEXTS = dict(reversed(TEMPLATES))
MIT_FILE = f"MIT License\n\nCopyright (c) 2020 Nobody Example\n\n{LICENSE_TEXTS['MIT']}"
GPL_HEADER = "# " + LICENSE_TEXTS["GPL-2.0"].replace(". ", ".\n# ") + "\nimport os\n"
LGPL_LINE = "Licensed under the GNU Lesser General Public License, version 3."
EMBEDDED_APACHE_FILE = f"{generate_text(2, 5_000)}\n\n{LICENSE_TEXTS['Apache-2.0']}\n\nAll rights reserved."

# Each case holds the input path and text, then the expected license, license_origin and license_path.
FILE_TREE_CASES = [
    ("app/LICENSE", MIT_FILE, "MIT", "own", "app/LICENSE"),
    ("app/main.py", "print()", "MIT", "inherited", "app/LICENSE"),
    ("app/main.py", "print()", "MIT", "inherited", "app/LICENSE"),
    ("./app//a/b/c/deep.py", None, "MIT", "inherited", "app/LICENSE"),
    (
        "app/license.py",
        "def check_license(key): ...",
        "MIT",
        "inherited",
        "app/LICENSE",
    ),
    ("app/short.py", "# Released under the GPL v3.", "GPL-3.0", "own", "app/short.py"),
    (
        "app/ours.py",
        "# SPDX-License-Identifier: Proprietary",
        UNRECOGNISED,
        "own",
        "app/ours.py",
    ),
    (
        "app/x.py",
        "# Licensed under the Acme License, Version 2.0",
        UNRECOGNISED,
        "own",
        "app/x.py",
    ),
    (
        "app/nd.md",
        "Licensed under CC BY-NC-ND 4.0.",
        "CC-BY-NC-ND-4.0",
        "own",
        "app/nd.md",
    ),
    ("app/gas.md", "It is released under pressure.", "MIT", "inherited", "app/LICENSE"),
    ("app/de.txt", "Mit.", "MIT", "inherited", "app/LICENSE"),
    ("setup.cfg", "license = ISC", "ISC", "own", "setup.cfg"),
    ("app/gpl.py", GPL_HEADER, "GPL-2.0", "own", "app/gpl.py"),
    (
        "app/long.txt",
        f"{generate_text(1, 30_000)}\n{LGPL_LINE}",
        "LGPL-3.0",
        "own",
        "app/long.txt",
    ),
    (
        "app/lib/COPYING.txt",
        LICENSE_TEXTS["BSD-3-Clause"],
        "BSD-3-Clause",
        "own",
        "app/lib/COPYING.txt",
    ),
    ("app/lib/x/y.c", "", "BSD-3-Clause", "inherited", "app/lib/COPYING.txt"),
    ("app/library/z.c", "", "MIT", "inherited", "app/LICENSE"),
    ("app/odd/Licence.md", None, UNRECOGNISED, "own", "app/odd/Licence.md"),
    ("app/odd/w.c", "", UNRECOGNISED, "inherited", "app/odd/Licence.md"),
    ("big/LICENSE", EMBEDDED_APACHE_FILE, "Apache-2.0", "own", "big/LICENSE"),
    (
        "memo",
        f"{generate_text(3, 500)} permission\n{LGPL_LINE}",
        "LGPL-3.0",
        "own",
        "memo",
    ),
    ("two/LICENSE.MIT", LICENSE_TEXTS["MIT"], "MIT", "own", "two/LICENSE.MIT"),
    ("two/LICENSE-ISC", LICENSE_TEXTS["ISC"], "ISC", "own", "two/LICENSE-ISC"),
    ("two/tie.rs", "", "ISC", "inherited", "two/LICENSE-ISC"),
    (
        "closed.c",
        "// Copyright 2021. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "own",
        "closed.c",
    ),
    ("tag.c", "// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "own", "tag.c"),
    ("story.txt", "She lost her driving licence in the river.", None, "none", None),
    (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "own", None),
    (None, None, None, "none", None),
    ("", "", None, "none", None),
]


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_resolves_license_from_notice_or_nearest_license_file(session, request):
    files_df = create_corpus_df(
        request.getfixturevalue(session),
        [row[:2] for row in FILE_TREE_CASES],
        FILES_SCHEMA,
    )
    actual = to_multiset(
        scan_licenses(files_df), "path", "license", "license_origin", "license_path"
    )
    assert actual == to_multiset((row[0], *row[2:]) for row in FILE_TREE_CASES)


def test_line_wrapped_headers_are_matched_in_full(spark):
    # The copyright holder, disclaimer and code are synthetic test data.
    copyright_line = "Copyright (c) 2020 Nobody Example. All rights reserved."
    disclaimer = 'THIS SOFTWARE IS PROVIDED "AS IS" AND ALL WARRANTIES ARE DISCLAIMED.'
    code = "\n".join(f"value{n} = compute({n})" for n in range(2_000))
    comment_styles = [
        ("", "# ", ""),
        ("", "// ", ""),
        ("/*\n", " * ", " */\n"),
        ("<!-- ", "", "--> "),
    ]
    comment_styles += [('"""', "", '"""\n'), ("", "", "\n")]
    files = [("LICENSE", LICENSE_TEXTS["Apache-2.0"])]
    expected = [("LICENSE", "Apache-2.0", "own")]
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"):
        clauses = [
            copyright_line,
            *re.split(r"(?<=[.:]) ", LICENSE_TEXTS[name]),
            disclaimer,
        ]
        for width, separator, newline in [
            (72, "\n\n", "\n"),
            (76, "\n", "\n"),
            (80, "\n\n", "\r\n"),
        ]:
            for style_index, (opening, line_prefix, closing) in enumerate(
                comment_styles
            ):
                wrapped = separator.join(
                    textwrap.fill(clause, width - len(line_prefix))
                    for clause in clauses
                )
                header = "".join(
                    f"{line_prefix}{line}\n" for line in wrapped.split("\n")
                )
                path = f"{name}/{width}/{style_index}"
                files.append(
                    (path, f"{opening}{header}{closing}{code}".replace("\n", newline))
                )
                expected.append((path, name, "own"))
    result_df = scan_licenses(create_corpus_df(spark, files, FILES_SCHEMA))
    assert to_multiset(result_df, "path", "license", "license_origin") == to_multiset(
        expected
    )


def test_detects_license_phrase_across_line_break(spark):
    header = "# " + LICENSE_TEXTS["Unlicense"].replace(
        "public domain", "public\n# domain"
    )
    assert (
        scan_licenses(create_corpus_df(spark, [("a.py", header)], FILES_SCHEMA))
        .first()
        .license
        == "Unlicense"
    )


def test_cosine_similarity_matches_hand_computed_value(spark):
    templates = [("A", "license red"), ("B", "license blue")]
    (row,) = scan_licenses(
        create_corpus_df(spark, [("f", "license red fox")], FILES_SCHEMA), templates
    ).collect()
    dot_product = 1 + 2 * (1 + math.log(2)) ** 2
    assert (row.license, row.license_cosine) == (
        "A",
        pytest.approx((dot_product / (dot_product + 2)) ** 0.5),
    )


def test_detects_every_template_as_header(spark):
    files = [
        (f"{n}.py", f"# {text}\nimport os") for n, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(create_corpus_df(spark, files, FILES_SCHEMA))
    expected = ((f"{n}.py", name, 1.0) for n, (name, _) in enumerate(TEMPLATES))
    assert to_multiset(result_df, "path", "license", "license_cosine") == to_multiset(
        expected
    )


def test_random_file_tree_matches_unfiltered_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [*generate_text(1, 30).split(), "the", "2.0", "3"]
    templates = [
        (f"L{n % 6}", " ".join(rng.choices(vocabulary, k=3 + n))) for n in range(12)
    ]

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    license_terms = {
        (name, term) for name, text in templates for term in count_terms(text)
    }
    doc_freq = Counter(term for _, term in license_terms)
    idf = {term: 1 + math.log(6 / count) for term, count in doc_freq.items()}

    def compute_tfidf(text: str) -> dict:
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_license(notices: list[str]) -> str | None:
        candidates = []
        for name, template in templates:
            min_doc_freq = min(doc_freq[word] for word in template.split())
            bigrams = itertools.pairwise(template.split())
            key_bigrams = {
                bigram
                for bigram in bigrams
                if min_doc_freq in map(doc_freq.get, bigram)
            }
            for notice_vector in map(compute_tfidf, notices):
                cosine = round(
                    sum(
                        w * notice_vector.get(t, 0)
                        for t, w in compute_tfidf(template).items()
                    ),
                    9,
                )
                if cosine >= 0.55 and key_bigrams & notice_vector.keys():
                    candidates.append((-cosine, name))
        return min(candidates, default=(0, None))[1]

    def generate_noisy_notice() -> str:
        words = rng.choice(templates)[1].split()
        replacements = [*vocabulary, "zz"]
        return " ".join(
            w if rng.random() < 0.5 else rng.choice(replacements) for w in words
        )

    folders = [
        "r/" + "/".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(300)
    ]
    license_files = {folder: generate_noisy_notice() for folder in folders[:7]}
    files = [
        (f"{folder}/{n}", f"{generate_noisy_notice()}\n{generate_noisy_notice()}")
        for n, folder in enumerate(folders)
    ]

    def find_inherited_license(path: str) -> str | None:
        if not (folder := posixpath.dirname(path)):
            return None
        return (
            (find_best_license([license_files[folder]]) or UNRECOGNISED)
            if folder in license_files
            else find_inherited_license(folder)
        )

    expected = [
        (
            path,
            find_best_license([text, *text.split("\n")])
            or find_inherited_license(path),
        )
        for path, text in files
    ]
    files += [(f"{folder}/LICENSE", text) for folder, text in license_files.items()]
    expected += [
        (path, find_inherited_license(path)) for path, _ in files[len(expected) :]
    ]
    result_df = scan_licenses(create_corpus_df(spark, files, FILES_SCHEMA), templates)
    assert to_multiset(result_df, "path", "license") == to_multiset(expected)


def test_empty_input(spark):
    assert scan_licenses(create_corpus_df(spark, [], FILES_SCHEMA)).collect() == []


def test_job_runs_from_cli(spark, tmp_path):
    create_corpus_df(
        spark, [row[:2] for row in FILE_TREE_CASES[:2]], FILES_SCHEMA
    ).write.parquet(f"{tmp_path}/files.parquet")
    main(["file_licenses", str(tmp_path), f"{tmp_path}/out"])
    report_df = spark.read.parquet(f"{tmp_path}/out/report")
    assert to_multiset(report_df, "path", "license") == to_multiset(
        [("app/LICENSE", "MIT"), ("app/main.py", "MIT")]
    )
