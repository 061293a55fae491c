"""The stored catalog: videos, their embeddings and the encoder that produced them.

Embeddings are expensive and immutable, while popularity changes with every event, so popularity
is kept in the totals table and joined at read time. Videos are sorted by ID, so a batch of
submissions reads only the Parquet pages that could contain its IDs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from reelrank.concurrency import run_concurrently
from reelrank.operators import admission, ranking
from reelrank.operators.encoders import (
    PrecomputedEncoder,
    Encoder,
    encode_videos,
    fallback_encoder_name,
)
from reelrank.operators.lookup import sort_by_key
from reelrank.operators.popularity import with_popularity
from reelrank.search.exact import ExactIndex
from reelrank.search.metrics import Metric
from reelrank.search.neighbours import Index
from reelrank.sources import schemas
from reelrank.sources.store import Commit, Snapshot
from reelrank.state.aggregates import SortedTable
from reelrank.state.feeds import Feed
from reelrank.state.watch_log import TOTALS

# stand_in names the fallback encoder used in place of a precomputed embedding. catalog_version is
# the ID of the batch that first stored the embedding.
VIDEOS = SortedTable(
    "videos",
    f"{schemas.VIDEOS}, added_seq BIGINT, stand_in STRING, catalog_version BIGINT",
    key="video_id",
)
# An accepted video's receipt holds the full submission, so that a rebuild can replay it.
SUBMISSION_RECEIPTS = SortedTable(
    "submission_receipts",
    f"seq BIGINT, {schemas.VIDEO_DETAILS}, status STRING, message STRING, reason STRING,"
    " refused_embedding ARRAY<FLOAT>, delivered_embedding ARRAY<FLOAT>",
    key="seq",
)
SUBMISSIONS = Feed("video_submissions", SUBMISSION_RECEIPTS)


def has_encoder(snapshot: Snapshot, encoder: Encoder) -> bool:
    """Return whether the catalog was embedded by an encoder with the same name and dimension."""
    properties = snapshot.properties
    return (properties.get("encoder"), properties.get("dimension")) == (
        encoder.name,
        encoder.dimension,
    )


def require_encoder(snapshot: Snapshot, encoder: Encoder) -> None:
    """Raise if the catalog is missing or ``encoder`` is incompatible with its embeddings."""
    if VIDEOS.name not in snapshot.tables:
        raise FileNotFoundError(f"no catalog is stored in {snapshot.root}")
    if not has_encoder(snapshot, encoder):
        stored_encoder = (
            snapshot.properties["encoder"],
            snapshot.properties["dimension"],
        )
        raise ValueError(
            f"the catalog in {snapshot.root} holds vectors of encoder {stored_encoder[0]!r} with dimension"
            f" {stored_encoder[1]}, not of {encoder.name!r} with dimension {encoder.dimension}"
        )


def get_catalog_versions(snapshot: Snapshot) -> range:
    """Return the catalog versions since the last full embedding run. Each only adds videos."""
    return range(snapshot.properties["embedded_in"], snapshot.batches(VIDEOS).stop)


def import_videos(commit: Commit, videos: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed ``videos``, overwrite the catalog with them and return the stored rows."""
    if "added_seq" not in videos.columns:
        videos = videos.withColumn("added_seq", lit(None))
    version = commit.next_batch(VIDEOS)
    metadata_columns = {
        "stand_in": fallback_encoder_name(encoder),
        "catalog_version": lit(version),
    }
    commit.properties.update(
        encoder=encoder.name, dimension=encoder.dimension, embedded_in=version
    )
    # Sort before encoding, because the sort evaluates its input twice.
    sorted_videos = sort_by_key(videos, "video_id").withColumns(metadata_columns)
    return commit.replace(VIDEOS, encode_videos(sorted_videos, encoder))


def change_encoder(commit: Commit, encoder: Encoder) -> None:
    """Re-embed all stored videos, including submitted ones, and record the embedding dimension.

    Raises if the dimension differs from the one the encoder declares, as no query would match.
    """
    if isinstance(encoder, PrecomputedEncoder):
        raise ValueError(
            "delivered vectors come with the input tables; build the catalog anew"
        )
    embedded_videos = import_videos(
        commit, commit.read(VIDEOS).drop("embedding"), encoder
    )
    dimension = admission.infer_dimension(embedded_videos) or encoder.dimension
    if dimension != encoder.dimension:
        raise ValueError(
            f"{encoder.name!r} gives {dimension} numbers, not {encoder.dimension}"
        )
    commit.properties["dimension"] = dimension


def with_submitted_videos(snapshot: Snapshot, videos: DataFrame) -> DataFrame:
    """Union ``videos`` with the accepted submissions whose IDs it does not already contain."""
    if not snapshot.batches(SUBMISSION_RECEIPTS):
        return videos
    receipts = snapshot.read(SUBMISSION_RECEIPTS).withColumnRenamed(
        "delivered_embedding", "embedding"
    )
    submitted_videos = admission.select_accepted_videos(receipts).join(
        videos, "video_id", "left_anti"
    )
    return videos.unionByName(submitted_videos, allowMissingColumns=True)


def admit_videos(commit: Commit, submissions: DataFrame, encoder: Encoder) -> DataFrame:
    """Add valid submissions with their embeddings; store and return a receipt for every submission.

    A rejected submission's receipt records the reason, and the embedding if it was invalid.
    """
    require_encoder(commit.base, encoder)
    provided_embedding = (
        col("embedding") if "embedding" in submissions.columns else lit(None)
    )
    annotated_df = submissions.withColumns(
        {
            "stand_in": fallback_encoder_name(encoder),
            "delivered": provided_embedding.cast("array<float>"),
        }
    )
    validated_df = admission.validate_submissions(
        annotated_df, commit.read(VIDEOS), encoder
    )
    is_failed = col("status") == "failed"
    is_duplicate = col("status") == "duplicate"
    receipt_columns = {
        "reason": when(is_duplicate, "id_taken").when(
            is_failed,
            concat(lit("vector_"), admission.vector_status(encoder.dimension)),
        ),
        "refused_embedding": when(is_failed, col("embedding")),
        "delivered_embedding": when(~is_failed & ~is_duplicate, col("delivered")),
    }
    accepted_df = admission.select_accepted_videos(validated_df, "stand_in")
    accepted_df = accepted_df.withColumn(
        "catalog_version", lit(commit.next_batch(VIDEOS))
    )
    receipts, _ = run_concurrently(
        commit.spark,
        partial(
            SUBMISSION_RECEIPTS.add, commit, validated_df.withColumns(receipt_columns)
        ),
        partial(VIDEOS.add, commit, accepted_df),
    )
    return receipts


def read_catalog(snapshot: Snapshot) -> DataFrame:
    """Read the stored videos with their current ``popularity_score``."""
    return with_popularity(snapshot.read(VIDEOS), snapshot.read(TOTALS)).drop(
        "logged_total"
    )


def read_added_videos(snapshot: Snapshot) -> DataFrame:
    """Read the videos added through submissions, each with its submission's ``seq``."""
    return (
        snapshot.read(VIDEOS).withColumnRenamed("added_seq", "seq").dropna(subset="seq")
    )


def read_invalid_vectors(snapshot: Snapshot) -> DataFrame:
    """Read the invalid embeddings of unsearchable videos and failed submissions (with ``seq``)."""
    failed_receipts = snapshot.read(SUBMISSION_RECEIPTS).filter(
        col("status") == "failed"
    )
    rejected_df = failed_receipts.select(
        "video_id", "seq", col("refused_embedding").alias("embedding")
    )
    stored_df = snapshot.read(VIDEOS).select("video_id", "embedding")
    embeddings_df = rejected_df.unionByName(stored_df, allowMissingColumns=True)
    status = admission.vector_status(snapshot.properties["dimension"])
    return embeddings_df.withColumn("status", status).filter(col("status") != "ok")


def build_catalog_index(
    snapshot: Snapshot,
    encoder: Encoder,
    metric_kind: str = "l2",
    since: int | None = None,
) -> ExactIndex:
    """Build an exact index over the stored embeddings for queries embedded by ``encoder``.

    With ``since``, index only the videos added after that catalog version.
    """
    require_encoder(snapshot, encoder)
    if since is None:
        videos = snapshot.read(VIDEOS)
    else:
        batch_ids = snapshot.batches(VIDEOS)
        videos = snapshot.read_batches(
            VIDEOS, range(max(batch_ids.start, since + 1), batch_ids.stop)
        )
        videos = videos.filter(col("catalog_version") > since)
    metric = Metric(metric_kind, encoder.tie_decimals)
    return ExactIndex.of_videos(videos, metric, snapshot.properties["dimension"])


def search_videos(
    snapshot: Snapshot, requests: DataFrame, encoder: Encoder, metric_kind: str, k: int
) -> DataFrame:
    """Return the ``k`` nearest stored videos for each embedded request, by ``l2`` or ``cosine``."""
    queries = ranking.build_fixed_k_queries(requests, k, encoder.dimension)
    index = build_catalog_index(snapshot, encoder, metric_kind)
    return ranking.search_with_titles(queries, index, snapshot.read(VIDEOS))


def recommend_for_requests(
    snapshot: Snapshot,
    requests: DataFrame,
    encoder: Encoder,
    pool_size: int | None = None,
    index: Index | None = None,
) -> DataFrame:
    """Recommend videos for requests embedded by ``encoder``, using the stored catalog and totals.

    ``pool_size`` overrides the candidate pool size, which is otherwise derived from ``top_k``.
    Pass an ``index`` over the same catalog to use it instead of an exhaustive search.
    """
    require_encoder(snapshot, encoder)
    queries = ranking.build_pool_queries(
        ranking.select_valid_requests(requests, encoder.dimension)
    )
    return ranking.recommend_videos(
        queries if pool_size is None else queries.withColumn("k", lit(pool_size)),
        index or build_catalog_index(snapshot, encoder),
        snapshot.read(VIDEOS),
        snapshot.read(TOTALS),
        ranking.Blend(decimals=encoder.tie_decimals),
    )
