"""Test that each operator overwrites input columns that share its output names and preserves the rest."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelrank.llm.deobfuscation import CharNgramModel
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.quality import METRIC_COLUMNS, LikelihoodRatioModel, assess_quality
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.sanitisation import sanitise
from reelrank.llm.token_counts import UnigramModel, count_tokens
from reelrank.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpora import CONFLICTING_COLUMNS, create_corpus_df


def quality(docs):
    return assess_quality(docs, LikelihoodRatioModel(np.zeros(8)))


def tokens(docs):
    return count_tokens(docs, UnigramModel.of({"so": -1.0}))


def toxicity(docs):
    char_model = CharNgramModel(np.zeros(2**21, np.float32))
    return score_toxicity(
        docs, ToxicityModel(char_model, pd.Index([], np.int64), np.zeros(2))
    )


ADDED_COLUMNS = {
    remove_repeats: {"repeat_spans", "kept"},
    scan_licenses: {"license", "license_cosine", "license_path", "license_origin"},
    quality: {*METRIC_COLUMNS, "score", "base_failed", "kept"},
    tokens: {"n_tokens", "n_pretokens"},
    toxicity: {"score"},
    sanitise: {"private_spans", "sanitised"},
}


@pytest.mark.parametrize("operator", ADDED_COLUMNS)
def test_only_added_columns_change(spark, operator):
    docs = create_corpus_df(
        spark, [(1, "a/b", "so it is")], "doc_id BIGINT, path STRING, text STRING"
    )
    (before,), (after,) = docs.collect(), operator(docs).collect()
    changed_columns = {
        name
        for name in after.asDict()
        if name not in before or before[name] != after[name]
    }
    assert changed_columns == ADDED_COLUMNS[operator] and changed_columns & set(
        CONFLICTING_COLUMNS
    )
    assert len(after) == len(set(docs.columns) | changed_columns)
