"""DuckDB reference queries for the exact search jobs."""

from reelrank.plans import shared_sql as sql

_NEAREST = "SELECT query_id, l2_rank AS rank, video_id, title, l2_sq FROM pairs WHERE rank <= k"
_SIMILAR = "SELECT query_id, cos_rank AS rank, video_id, title, cosine FROM pairs WHERE rank <= k"
_TEXT_PAIRS = sql.pairs(
    sql.HASHED_REQUESTS, sql.HASHED_VIDEOS, k="3", compare=sql.ROUND_TEMPLATE
)

NEAREST_VIDEOS = f"WITH {sql.pairs()} {_NEAREST}"
MOST_SIMILAR_VIDEOS = f"WITH {sql.pairs()} {_SIMILAR}"
NEAREST_BY_TEXT = f"WITH {_TEXT_PAIRS} {_NEAREST}"
MOST_SIMILAR_BY_TEXT = f"WITH {_TEXT_PAIRS} {_SIMILAR}"

NEAREST_AT_COMMON_DIMENSION = f"""
WITH {sql.pairs(dimension=sql.COMMON_DIMENSION)}
SELECT query_id, l2_rank AS rank, video_id, l2_sq, cosine FROM pairs WHERE rank <= k"""

L2_COSINE_COMPARISON = f"""
WITH {sql.pairs(k="3")}
SELECT a.query_id, a.l2_rank AS rank, a.video_id AS l2_video_id, a.l2_sq,
       b.video_id AS cosine_video_id, b.cosine, a.video_id = b.video_id AS same_video
FROM pairs a JOIN pairs b ON a.query_id = b.query_id AND a.l2_rank = b.cos_rank
WHERE a.l2_rank <= 3"""
