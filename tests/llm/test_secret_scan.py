"""Tests for detecting plaintext and nested-encoded secrets and reporting their source offsets."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import string
import zlib
from itertools import groupby, islice, product
from urllib.parse import quote_from_bytes, quote_plus

import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.secret_scan import (
    OVERSIZED,
    DEFAULT_SCANNER,
    DetectionRule,
    SecretScanner,
    scan_secrets,
)
from reelrank.llm.wrappings import DecodedLayer, Encoding
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)

# All credentials in this module are fake test values.
PASSWORD = 'password = "made-up.123"'
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_ENCODERS = {
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "wrapped base64": lambda data: base64.encodebytes(data).rstrip(),
    "url": lambda data: quote_from_bytes(data, safe="").encode(),
    "form": lambda data: quote_plus(data).encode(),
    "byte escapes": lambda data: b"".join(b"\\x%02x" % byte for byte in data),
}
ASCII_ENCODERS = {
    "unicode escapes": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "entities": lambda data: b"".join(b"&#%d;" % byte for byte in data),
}
COMPRESSORS = {
    "gzip": lambda data: gzip.compress(data, mtime=0),
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
    "deflate": lambda data: zlib.compress(data, wbits=-15),
}


def find_plaintext_secrets(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(text: str, scanner: SecretScanner = DEFAULT_SCANNER) -> tuple:
    return scanner.scan(pa.array([text]))[0]


TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "paſſwd",
    "to\u212aen",
    "=",
    ":",
    " ",
    '"',
    "é😀",
    "\n",
    "abc",
    "%41",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "AKIA", "MADEUP00", "0123456789ab"]),
        max_size=25,
    )
)
def test_plaintext_secrets_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in scan(text)[0] if not finding.wrappings
    ] == find_plaintext_secrets(text)


ENCODING_STEPS = st.one_of(
    st.sampled_from([(name,) for name in TEXT_ENCODERS | ASCII_ENCODERS]),
    st.tuples(
        st.sampled_from(list(COMPRESSORS)), st.sampled_from(list(TEXT_ENCODERS)[:3])
    ),
    st.tuples(
        st.sampled_from(list(COMPRESSORS)[:-1]), st.sampled_from(list(TEXT_ENCODERS))
    ),
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(ENCODING_STEPS, min_size=1, max_size=4),
    st.sampled_from([PASSWORD, ACCESS_KEY, HEX_KEY]),
)
@example([("base64",), ("base64",), ("url",), ("zstd", "url")], PASSWORD)
@example([("url",), ("zstd", "url")], PASSWORD)
@example([("byte escapes",), ("zlib", "form")], HEX_KEY)
def test_detects_and_redacts_secrets_in_nested_encodings(steps, secret):
    encoded = f"some words; {secret}; more words".encode()
    for name in (name for step in steps for name in step):
        encoded = (TEXT_ENCODERS | ASCII_ENCODERS | COMPRESSORS)[name](encoded)
    secrets, redacted = scan(f"Vórher 😀 {encoded.decode()} nachher")
    assert find_plaintext_secrets(secret)[0][0] in {finding.kind for finding in secrets}
    assert all(
        9 <= finding.start < finding.end <= 9 + len(encoded) for finding in secrets
    )
    assert redacted.startswith("Vórher 😀 ") and redacted.endswith(" nachher")
    assert not scan(redacted)[0]


@pytest.mark.parametrize(
    ("text", "redacted", "wrappings"),
    [
        ("é?a=1&token%3Dmade%2Dup&b=%20", "é?a=1&<SECRET>&b=%20", ["escapes"]),
        ("x token%25253Dmadeup y", "x <SECRET> y", ["escapes"] * 3),
        ("q=token+%3D+madeup+y", "q=<SECRET>+y", ["form", "escapes"]),
        (r"{\"secret\": \"madeup\"}", r"{\"<SECRET>\"}", ["escapes"]),
        ("a ｔｏｋｅｎ＝made\u200bup b", "a <SECRET> b", ["escapes"]),
        ("a token&equals;&#x6d;adeup b", "a <SECRET> b", ["escapes"]),
        ("é ISEhdG9rZW49bWFkZXVwISEh é", "é ISEh<SECRET>ISEh é", ["base64"]),
        ("a.b/cde/ISEhdG9rZW49bWFkZXVwISEh", "a.b/cde/ISEh<SECRET>ISEh", ["base64"]),
        ("ISEhISEhdG9rZW49\r\nbWFkZXVwISEh", "ISEhISEh<SECRET>ISEh", ["base64"]),
        (
            "IS%45hdG9rZW4lM0RtYWRldXAh",
            "IS%45h<SECRET>h",
            ["escapes", "base64", "escapes"],
        ),
    ],
)
def test_spans_cover_only_the_encoded_secret(text, redacted, wrappings):
    secrets, result = scan(text)
    assert result == redacted
    assert list(secrets[0].wrappings) in (wrappings, wrappings[1:])


def test_reports_every_occurrence_of_a_duplicate_payload():
    blob = base64.b64encode(zlib.compress(ACCESS_KEY.encode() * 9)).decode().rstrip("=")
    secrets, redacted = scan(f"{blob} and {blob}")
    assert redacted == "<SECRET> and <SECRET>"
    assert [finding.wrappings for finding in secrets] == [("base64", "zlib")] * 2


def test_nesting_depth_is_unlimited():
    secrets, _ = scan("token&" + "amp;" * 1_500 + "#61;madeup")
    assert [len(finding.wrappings) for finding in secrets] == [1_501]


def test_scan_terminates_on_cyclic_encoding():
    def decode_reversed(data: bytes, max_bytes: int):
        yield DecodedLayer(
            data[::-1], lambda start, end: (len(data) - end, len(data) - start)
        )

    scanner = SecretScanner(wrappings=[Encoding("mirror", "", decode_reversed)])
    assert scan("token=madeup puedam=nekot", scanner)[0] == [
        ("assign", 0, 12, ()),
        ("assign", 13, 25, ("mirror",)),
    ]


@pytest.mark.parametrize(
    "ending", [b"", b"damaged!"], ids=["cut off", "wrong checksum"]
)
def test_detects_secrets_in_truncated_or_corrupt_stream(ending):
    blob = base64.b64encode(gzip.compress(PASSWORD.encode() * 5)[:-8] + ending).decode()
    assert [finding.wrappings for finding in scan(blob)[0]] == [("base64", "gzip")]


@pytest.mark.parametrize("name", COMPRESSORS)
def test_redacts_decompression_bomb_as_oversized(name):
    blob = base64.b64encode(COMPRESSORS[name](b" " * 5_000_000)).decode().rstrip("=")
    secrets, redacted = scan(
        f"a {blob} b token=madeup", SecretScanner(max_bytes=100_000)
    )
    assert {finding.kind for finding in secrets} == {OVERSIZED, "assign"}
    assert redacted == "a <SECRET> b <SECRET>"


def test_ignores_encoded_text_without_secrets():
    encoded = base64.encodebytes(
        gzip.compress(generate_text(1, 5_000).encode())
    ).decode()
    assert scan(f"100% &amp; a%20b C:\\new \\ud83d &#9999999; x^2 {encoded}") == (
        [],
        None,
    )


def test_formulas_are_not_detected_as_zlib_streams():
    suffixes = islice(product(string.ascii_letters + " +-", repeat=3), 0, None, 9)
    assert scan(" ".join(f"x^2{''.join(suffix)}" for suffix in suffixes))[0] == []


def test_custom_rule_and_mask():
    scanner = SecretScanner(
        [DetectionRule("pin", re.compile(rb"(?<=PIN )[0-9]{4}"))], mask="****"
    )
    assert scan("PIN%201234, token=madeup", scanner)[1] == "PIN%20****, token=madeup"


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(2, 200_000)
    secret_rows = [(None, f"😀 token={HEX_KEY}", None)] * 2 + [
        (1, f"{long_text} {ACCESS_KEY}", "web")
    ]
    docs_df = create_corpus_df(spark, make_edge_case_rows() + secret_rows)
    result_df = scan_secrets(docs_df)
    assert result_df.columns == docs_df.columns

    def build_expected_row(doc_id, text, source):
        spans = find_plaintext_secrets(text)
        masked_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        runs = groupby(
            enumerate(text or ""),
            lambda indexed_char: indexed_char[0] in masked_offsets,
        )
        segments = (
            "<SECRET>" if masked else "".join(dict(run).values())
            for masked, run in runs
        )
        redacted = text and "".join(segments)
        return doc_id, source, [(*span, ()) for span in spans], redacted, "extra"

    actual = to_multiset(result_df, "doc_id", "source", "secrets", "redacted", "kind")
    assert actual == to_multiset(
        build_expected_row(*row) for row in make_edge_case_rows() + secret_rows
    )
    assert scan_secrets(create_corpus_df(spark, [])).collect() == []


def test_job_matches_reference_regexes(sample, sample_rows):
    def build_expected_row(doc_id, text):
        spans = find_plaintext_secrets(text)
        spans_str = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
            0,
        )

    assert to_multiset(jobs.secret_spans(*sample)) == to_multiset(
        build_expected_row(*row[:2]) for row in sample_rows
    )
