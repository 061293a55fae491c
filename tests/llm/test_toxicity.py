"""Tests for text deobfuscation and for toxicity scoring on held-out documents."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import arrays, deobfuscation, jobs
from reelrank.llm.corpus import read_table
from reelrank.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ("idiot", "stupid", "loser")
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0s3r": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l 0 s 3 r": "loser",
    "stuuuuupiiid": "stupid",
    "1di000t": "idiot",
    "s. t. u. p. i. d": "stupid",
    "stu.pid": "stupid",
    "id iot": "idiot",
    "l  o  s  e  r": "loser",
    "i d ii o t": "idiot",
}
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n):
        word = INSULTS[n % 3] if n % 4 == 0 else "good"
        return f"{generate_text(n, 20 + n % 30)} {word} {generate_text(-n, 10)}"

    docs_df = create_corpus_df(
        spark, make_edge_case_rows() + [(n, make_text(n), "web") for n in range(1, 400)]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(1, 400)]
    labels += [(4, 0), (5, None), (6, 7), (None, 1), (901, 0), (906, 0), (5_000, 1)]
    return fit_toxicity(docs_df, create_corpus_df(spark, labels, LABELS_SCHEMA))


def deobfuscate_texts(model, texts):
    decoded = model.characters.decode(pa.array(texts, pa.string()))
    return deobfuscation.to_strings(decoded).to_pylist()


def test_restores_obfuscated_words(model):
    assert deobfuscate_texts(model, list(OBFUSCATED_WORDS)) == list(
        OBFUSCATED_WORDS.values()
    )


def test_plain_text_is_only_lowercased(model):
    texts = [
        "Good, that is 1500 in 2018!",
        "",
        "É 日本語 😀",
        "a b",
        "good. good -- good",
    ]
    assert deobfuscate_texts(model, [*texts, None]) == [
        text.lower() for text in texts
    ] + [""]


def build_lattice(text: str) -> tuple[np.ndarray, list[list[tuple]]]:
    code_points = deobfuscation._collapse_text(
        deobfuscation.to_code_points(pa.array([text])).data
    ).points
    arcs = [[(code_point, 0.0)] for code_point in code_points]
    for position, candidates, costs in zip(*deobfuscation._build_lattice(code_points)):
        arcs[position] = [arc for arc in zip(candidates, costs) if np.isfinite(arc[1])]
    return code_points, arcs


@settings(deadline=None)
@given(st.lists(st.text("oo1 d.$", max_size=7), min_size=1, max_size=4))
def test_viterbi_finds_minimum_cost_path_for_each_text(model, texts):
    for text, restored in zip(texts, deobfuscate_texts(model, texts)):
        code_points, arcs = build_lattice(text)
        min_costs = {}
        for path in itertools.product(*arcs):
            emitted = [code_point for code_point, _ in path if code_point >= 0]
            classes = deobfuscation._char_classes(np.array([10] * 4 + emitted))
            contexts = np.convolve(classes[:-1], 64 ** np.arange(4), "valid")
            surprisal = model.characters.surprisal(contexts, classes[4:]).sum()
            decoded = "".join(map(chr, emitted[:-4]))
            min_costs[decoded] = min(
                min_costs.get(decoded, np.inf), surprisal + sum(arc[1] for arc in path)
            )
        best = "".join(
            chr(n) for n in model.characters._best_path(code_points)[:-4] if n >= 0
        )
        assert min_costs[best] == pytest.approx(min(min_costs.values()))
        assert re.sub("[ .]+", " ", restored) == re.sub("[ .]+", " ", best)


def reference_viterbi(model, text: str) -> str:
    paths = {0: (0.0, "")}
    for arcs in build_lattice(text)[1]:
        next_paths = {}
        for (context, (path_cost, decoded)), (
            code_point,
            arc_cost,
        ) in itertools.product(paths.items(), arcs):
            if code_point >= 0:
                char_class = deobfuscation._char_classes(np.array([code_point]))
                path_cost += model.characters.surprisal(
                    np.array([context]), char_class
                )[0]
                context = (context * 64 + int(char_class[0])) % 64**4
                decoded = decoded + chr(code_point)
            next_paths[context] = min(
                next_paths.get(context, (math.inf, "")), (path_cost + arc_cost, decoded)
            )
        paths = next_paths
    return min(paths.values())[1][:-4]


def test_long_runs_of_ambiguous_characters_decode_to_best_path(model):
    words = random.Random(1).choices(list(OBFUSCATED_WORDS), k=130)
    texts = [
        ".".join(words),
        " ".join(generate_text(7, 90).replace(" ", "").replace("i", "1")),
    ]
    assert deobfuscate_texts(model, texts) == [
        reference_viterbi(model, text) for text in texts
    ]
    restored = deobfuscate_texts(
        model, [f"n{'o' * repeats} 1d10t" for repeats in (100, 125, 1_000_000)]
    )
    assert len(set(restored)) == 1 and restored[0].endswith(" idiot")


def test_score_is_sigmoid_of_weighted_feature_counts(spark, model):
    def hash_feature(word: str, is_whole_word: bool) -> int:
        hasher = arrays.make_substring_hasher(np.array(list(map(ord, word))))
        hash_value = int(hasher(np.array([0]), np.array([len(word)])).view(np.int64)[0])
        return ~hash_value if is_whole_word else hash_value

    def reference_score(text: str) -> float:
        words = re.findall("[a-z]+", reference_viterbi(model, text))
        weights = model.weights
        feature_counts = Counter(hash_feature(word, True) for word in words)
        feature_counts.update(
            hash_feature(w[:n], False) for w in words for n in range(4, min(len(w), 9))
        )
        weighted_sum = sum(
            w * math.log2(1 + feature_counts[feature])
            for feature, w in zip(model.cues, weights)
        )
        baseline = weights[-2] * len(words) / (len(words) + 2000) + weights[-1]
        return 1 / (1 + math.exp(-weighted_sum - baseline))

    texts = [
        "",
        generate_text(1, 50),
        f"l0ser {generate_text(2, 80)} loser, st.upid",
        "idiotic",
    ]
    scored_df = score_toxicity(
        create_corpus_df(spark, [(n, text, "") for n, text in enumerate(texts)]), model
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx(list(map(reference_score, texts)))


@pytest.mark.parametrize(
    ("words", "footer"),
    [(3_000, ""), (600, generate_text(0, 100))],
    ids=["many words", "shared footer"],
)
def test_learns_every_toxic_word_in_training_data(spark, words, footer):
    # Each generated word is a placeholder for a distinct insult.
    insults = [
        "".join(letters) for letters in itertools.product("cwxyz", "aeiou", repeat=3)
    ]
    insults = random.Random(2).sample(insults, words)
    toxic_texts = [
        f"{generate_text(n, 12)} {insults[n % words]}" for n in range(1, 4 * words + 1)
    ]
    texts = toxic_texts + [generate_text(-n - 10**6, 13) for n in range(4 * words)]
    docs_df = create_corpus_df(
        spark, [(n, f"{text}\n{footer}", "") for n, text in enumerate(texts)]
    )
    labels_df = create_corpus_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    filtered_df = drop_toxic(docs_df, fit_toxicity(docs_df, labels_df))
    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        (n,) for n in range(len(toxic_texts), len(texts))
    )


def test_drops_obfuscated_insults_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [
        (n, f"{generate_text(n + 1_000, 40)} {word} ok", "")
        for n, word in enumerate(OBFUSCATED_WORDS)
    ]
    toxic_rows.append((99, generate_text(99, 20_000) + " you stupid idiot", ""))
    docs_df = create_corpus_df(spark, make_edge_case_rows() + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id", "text", "source") == to_multiset(
        make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


def test_model_fit_on_empty_data_flags_nothing(spark):
    empty_model = fit_toxicity(
        create_corpus_df(spark, []), create_corpus_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(create_corpus_df(spark, []), empty_model).collect() == []
    assert (
        drop_toxic(create_corpus_df(spark, [(1, "idiot", "")]), empty_model).count()
        == 1
    )


def test_job_is_accurate_on_held_out_labels(sample, sample_rows):
    scores_df = jobs.toxicity_scores(*sample).join(
        read_table(*sample, "labels"), "doc_id", "left"
    )
    confusion_counts = to_multiset(scores_df, "held_out", "toxic", "predicted")
    assert confusion_counts.total() == len(sample_rows)
    assert (
        confusion_counts[True, 1, 1]
        >= 0.75 * (confusion_counts[True, 1, 1] + confusion_counts[True, 1, 0])
        > 0
    )
    assert confusion_counts[True, 0, 1] <= 0.03 * confusion_counts[True, 0, 0]
