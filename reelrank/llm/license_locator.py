"""Regex prefilter that avoids vectorizing texts that cannot match any license template.

Each template is filtered on one of two necessary conditions. First, a match must contain one of the
template's identifying phrases. Second, if a text lacks some of the template's words, the cosine
similarity is bounded by the norm of the rest of the template's unit vector. Words can therefore be
selected until that residual norm falls below the threshold, and a match must contain one of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Row

# These occur in almost every English text, so they are selected only as a last resort.
_STOP_WORDS = frozenset(
    "a all an and any are as at be but by can for from in is it may not of on one or so that the "
    "this to under use was will with you your".split()
)


def _required_terms(template: Sequence[Row], min_cosine: float) -> set[str]:
    """Return a set of terms such that any text matching the template contains at least one."""
    identifying_terms = {row.term for row in template if row.names}
    if not any(_STOP_WORDS.issuperset(phrase.split()) for phrase in identifying_terms):
        return identifying_terms
    remaining, selected = {row.term: row.weight for row in template}, set()
    while (
        remaining
        and sum(weight**2 for weight in remaining.values()) >= min_cosine**2 - 1e-6
    ):
        scores = Counter()
        for term, weight in remaining.items():
            scores.update(dict.fromkeys(term.split(), weight**2))
        # Prefer long words: they are rarer, so they produce fewer false positives.
        word = max(
            scores,
            key=lambda w: (w not in _STOP_WORDS, round(scores[w] * len(w) ** 2, 9), w),
        )
        remaining = {
            term: weight
            for term, weight in remaining.items()
            if word not in term.split()
        }
        selected.add(word)
    return selected


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a trie-structured regex from sorted terms, so common prefixes are tested only once."""
    if not terms or not terms[0]:
        return "" if terms else "(?!)"
    branches = [
        (r"[^\p{L}0-9]*+" if char == " " else re.escape(char))
        + _build_trie_pattern([t[1:] for t in group])
        for char, group in groupby(terms, lambda term: term[0])
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else branches[0]


def build_prefilter_pattern(
    templates: Iterable[Sequence[Row]], min_cosine: float
) -> str:
    """Build a regex that selects lowercase texts that could match any of the templates.

    Each template has one row per ``term``, with its ``weight`` and a ``names`` flag that marks the
    template's identifying terms.
    """
    terms = sorted(
        set().union(*(_required_terms(template, min_cosine) for template in templates))
    )
    numeric_terms = [term for term in terms if term[0] in "0123456789"]
    word_terms = [term for term in terms if term not in numeric_terms]
    return f"(?<![a-z]){_build_trie_pattern(word_terms)}|(?=[0-9]){_build_trie_pattern(numeric_terms)}"
