"""Cache of custom model embeddings, keyed by text hash to avoid paying for repeated inference."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, unhex

from reelrank.models.supplied import CustomModelEncoder
from reelrank.operators.skew import hash_bucket, salted_join, count_task_slots
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store, Table

# One row per embedding attempt. Each text has at most one successful attempt.
TEXT_VECTORS = Table(
    "text_vectors", "digest BINARY, embedding ARRAY<FLOAT>, error STRING"
)


def _outcomes(attempts: DataFrame) -> DataFrame:
    """Return each text's embedding if any attempt succeeded, otherwise one of its errors."""
    is_success = col("error").isNull()
    failed = (
        attempts.filter(~is_success)
        .groupBy("digest")
        .agg(F.max("error").alias("error"))
    )
    succeeded = attempts.filter(is_success)
    recovered = succeeded.join(failed, "digest", "left_semi")
    return succeeded.unionByName(failed.join(recovered, "digest", "left_anti"), True)


def embed_with_cache(
    store: Store,
    df: DataFrame,
    model: CustomModelEncoder,
    num_stages: int,
    max_concurrency: int = 0,
) -> DataFrame:
    """Replace each row's ``text`` with its ``embedding`` and, if the model failed, the ``error``.

    Only distinct, uncached texts are sent to the model, by at most ``max_concurrency`` tasks at a
    time. The work is split into ``num_stages`` separately committed stages, so an interrupted run
    loses at most one stage and a rerun processes only the missing and failed texts.
    """
    cache_key = concat(lit(f"{model.name!r} {model.dimension} "), col("text"))
    keyed = df.withColumn("digest", unhex(sha2(cache_key, 256)))
    cached = store.read(TEXT_VECTORS).filter(col("error").isNull())
    pending = materialize(
        keyed.select("digest", "text")
        .dropna()
        .distinct()
        .join(cached, "digest", "left_anti")
    )
    calls_per_stage = math.ceil(pending.count() / (model.batch_size * num_stages))
    for stage in range(num_stages if calls_per_stage else 0):
        texts = pending.filter(hash_bucket(num_stages, "digest") == stage)
        partitioned = texts.repartition(
            min(calls_per_stage, max_concurrency or count_task_slots(df)), "digest"
        )
        outcomes = partitioned.select(
            "digest", model.try_encode(col("text")).alias("outcome")
        )
        with store.commit() as commit:
            commit.append(TEXT_VECTORS, outcomes.select("digest", "outcome.*"))
    results = _outcomes(store.read(TEXT_VECTORS))
    return salted_join(keyed.drop("text"), results, "digest", "left").drop("digest")
