"""Test PII detection against plain regular expressions, and disclosure scores on a hand-checked corpus.

All names, addresses and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import when

from reelrank.llm import corpus, jobs, sanitisation
from reelrank.llm.personal_data import keyword_entity_type
from reelrank.llm.sanitisation import SanitisationPolicy, measure_disclosure, sanitise
from tests.llm.corpora import to_multiset, create_corpus_df, make_edge_case_rows
from tests.support.runs import session_with


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def entities(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_edge_case_rows_and_random_fragments_match_regex_reference(tight):
    rng = random.Random(0)
    fragments = [
        *" .-+@_😀é\n",
        "a@b.example",
        "10.0.0.255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "42",
    ]
    fragments += ["+1 (202) 555-0100", "4111-1111-1111-1112", "+30569309025904"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=9)), "") for n in range(250)
    ]
    rows += [(None, "😀 a@b.example_c@d.example", "")] * 2 + [
        (300, "a" * 9_000 + " @ 1.2.3.4", "")
    ]
    results = sanitise(create_corpus_df(tight, rows)).collect()
    spans = (
        (r.doc_id, [s for s in r.private_spans if s.kind != "term"]) for r in results
    )
    assert to_multiset(spans) == to_multiset(
        (doc_id, entities(text)) for doc_id, text, _ in rows
    )
    assert all(row.sanitised == row.text for row in results if not entities(row.text))


CLINIC_ROWS = [
    (1, "Write to Quill at q@example.org", ""),
    (2, f"Write to Quill or Wren at q@example.org.{' ' * 100}QUILL 😀 Quills", ""),
    (3, "Write to Quills or to us at home", ""),
    *((n, f"Write to us or stay at home {n}", "") for n in range(4, 17)),
]


def test_disclosure_matches_hand_computed_values(spark):
    disclosures = dict(
        measure_disclosure(create_corpus_df(spark, CLINIC_ROWS))
        .select("term", "disclosure")
        .collect()
    )
    assert disclosures["quill"] == disclosures["wren"] == 1 and disclosures[
        "write"
    ] == pytest.approx(0)
    assert disclosures["q."] == pytest.approx(
        math.log(16 * 2 / (2 * 3)) / math.log(16 / 2)
    )


@pytest.mark.parametrize("limit", [2**20, 100], ids=["listed terms", "filtered terms"])
def test_high_disclosure_terms_are_generalised_or_removed(spark, limit):
    session = session_with(spark, {corpus.BROADCAST_BYTES.key: limit})
    results = sanitise(
        create_corpus_df(session, CLINIC_ROWS), SanitisationPolicy(max_disclosure=0.8)
    ).collect()
    assert {row.doc_id: row.sanitised for row in results if row.private_spans} == {
        1: "Write to [REMOVED] at [EMAIL]",
        2: f"Write to [REMOVED] or w. at [EMAIL].{' ' * 100}[REMOVED] 😀 Quills",
    }


@pytest.mark.parametrize("beside", [0, 17], ids=["always far", "mostly near"])
def test_name_cooccurring_with_email_is_masked_at_any_distance(spark, beside):
    def make_letter(n, name, address):
        return f"Dear {name}, {'all is well ' * (1 if n < beside else 20)}{'!' * n} {address}"

    rows = [(n, make_letter(n, "Zorba", "q@example.org"), "") for n in range(20)]
    rows += [(n, make_letter(n, "Zed", "bye"), "") for n in range(20, 60)]
    changed_df = sanitise(create_corpus_df(spark, rows)).filter("sanitised != text")
    expected = ((n, make_letter(n, "z.", "[EMAIL]")) for n in range(20))
    assert to_multiset(changed_df, "doc_id", "sanitised") == to_multiset(expected)


@pytest.mark.parametrize(
    ("crowd", "reach"), [(8, 80), (1, None)], ids=["recurring", "any entity"]
)
def test_term_spans_match_brute_force(tight, monkeypatch, crowd, reach):
    monkeypatch.setattr(sanitisation, "_CROWD", crowd)
    rng = random.Random(1)
    addresses = [
        "a@x.example b@x.example",
        "c@x.example",
        "c@x.example d@x.example",
        "",
        "",
        "",
    ]
    words = [
        (f"w{rng.randrange(40)}", f"v{n % 12}", f"u{n % 3}", "all") for n in range(48)
    ]
    rows = [
        (n, f"{' '.join(w)}{' ' * 90}{addresses[n % 6]}", "")
        for n, w in enumerate(words)
    ]
    if reach is None:
        rows = [(n, text + f" {n}@x.example" * (n % 5 == 0), "") for n, text, _ in rows]
    rows += rows[:3] + [(99, rows[0][1], "")]
    doc_terms = [set(text.split()) for _, text, _ in rows]
    cooccurrences = Counter((a, b) for terms in doc_terms for a in terms for b in terms)

    def discloses_entity(term, entity):
        information_content = math.log(len(rows) / cooccurrences[entity, entity])
        return (
            information_content
            + math.log(cooccurrences[term, entity] / cooccurrences[term, term])
        ) / information_content >= 0.7

    expected = [
        (doc_id, *word.span())
        for doc_id, text, _ in rows
        for word in re.finditer(r"\w+", text[:90])
        if any(discloses_entity(word[0], entity) for entity in text[90:].split())
    ]
    results = sanitise(
        create_corpus_df(tight, rows),
        SanitisationPolicy(max_disclosure=0.7, reach=reach),
    ).collect()
    spans = (
        (r.doc_id, s.start, s.end)
        for r in results
        for s in r.private_spans
        if s.kind == "term"
    )
    assert expected and to_multiset(spans) == to_multiset(expected)


def test_other_pattern_matches_do_not_truncate_context_window(spark):
    card = "4111 1111 1111 1111"
    text = f"Far Wren {'12,' * 25}{card} exp 12/27, holder Zorba Quill{',34' * 15} Edge Out"
    disclosure_df = measure_disclosure(
        create_corpus_df(spark, [(1, text, ""), (2, "exp 12/27, holder", "")])
    )
    identifying_terms_df = disclosure_df.filter("disclosure = 1 AND term NOT LIKE '%.'")
    assert {row.term for row in identifying_terms_df.collect()} == {
        "wren",
        "zorba",
        "quill",
        "34",
        "edge",
    }


def test_keyword_entities_with_custom_taxonomy(spark):
    rows = [
        (1, "Zorbitol treats Moon Fever", ""),
        (2, "for moon fever take zorbitol daily", ""),
    ]
    rows += [(n, f"take aspirin for what it treats {n}", "") for n in range(3, 12)]
    policy = SanitisationPolicy(
        kinds=[keyword_entity_type("illness", ["moon fever", "a+b"])],
        min_texts=2,
        generalise=lambda term: when(term.isin("zorbitol", "aspirin"), "a drug"),
    )
    changed_df = sanitise(create_corpus_df(spark, rows), policy).filter(
        "sanitised != text"
    )
    expected = [("a drug treats [ILLNESS]",), ("for [ILLNESS] take a drug daily",)]
    assert to_multiset(changed_df, "sanitised") == to_multiset(expected)


def test_sanitises_long_address_book(spark):
    address_book = (
        "".join(f"é Name{n} <{n}@example.org>\n" for n in range(3_000)) + "-" * 100_000
    )
    result_df = sanitise(
        create_corpus_df(spark, [(1, address_book, ""), (2, "é, none", "")])
    ).filter("doc_id = 1")
    assert result_df.first().sanitised == "é n. <[EMAIL]>\n" * 3_000 + "-" * 100_000


def test_term_entity_pairs_scale_linearly_with_recurring_addresses(spark):
    entries = [f"Name{n} <x{n}@example.org>\n" for n in range(2_500)]
    docs = create_corpus_df(
        spark, [(n, text, "") for n, text in enumerate([*entries, "".join(entries)])]
    )
    mentions = sanitisation._find_mentions(docs, SanitisationPolicy())
    assert (
        sanitisation._compute_disclosures(
            docs, mentions, SanitisationPolicy(), to_mask=True
        ).count()
        < 5 * 2_500
    )
    masked = to_multiset(sanitise(docs), "sanitised")
    assert masked == {("n. <[EMAIL]>\n",): 2_500, ("n. <[EMAIL]>\n" * 2_500,): 1}


def test_empty_input(spark):
    assert sanitise(create_corpus_df(spark, [])).collect() == []


def test_job_matches_regex_reference(sample, sample_rows):
    results_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(*sample).collect()
    }
    assert len(results_by_id) == len(sample_rows) and any(
        "term" in row.spans for row in results_by_id.values()
    )
    for doc_id, text, _ in sample_rows:
        row, spans = results_by_id[doc_id], entities(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{k}"] for k in PII_RULES] == [
            sum(s[0] == k for s in spans) for k in PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("term"))
            == serialised_spans
        )
        assert bool(row.spans) == bool(spans)
