"""DuckDB SQL reference queries for the catalog jobs."""

from reelrank.plans import shared_sql as sql

TEXT_CATALOG = f"""
SELECT video_id, title, category, coalesce(total, 1) AS popularity_score, embedding
FROM {sql.HASHED_VIDEOS} LEFT JOIN {sql.totals()} USING (video_id)"""

VECTOR_STATUS = f"""
WITH checked AS (
    SELECT video_id, embedding, len(embedding)::INT AS dim,
           CASE WHEN coalesce(dim, 0) = 0 THEN 'missing'
                WHEN dim <> {sql.COMMON_DIMENSION} THEN 'wrong_length'
                WHEN dim <> len(list_filter(embedding, lambda x: isfinite(x))) THEN 'not_finite'
                ELSE 'ok' END AS status
    FROM videos)
SELECT video_id, status, dim,
       if(status = 'ok', sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))), NULL)
           AS norm
FROM checked"""

SUBMISSION_RECEIPTS = f"""
SELECT seq, video_id, status,
       CASE status WHEN 'added' THEN 'Video ' || video_id || ' added successfully.'
                   WHEN 'duplicate' THEN 'Video ID ' || video_id || ' already exists.' END message
FROM (SELECT s.seq, video_id,
             CASE WHEN video_id IN (SELECT video_id FROM videos) OR s.seq > a.seq THEN 'duplicate'
                  WHEN s.seq = a.seq THEN 'added' ELSE 'failed' END AS status
      FROM video_submissions s LEFT JOIN {sql.accepted_submissions()} a USING (video_id))"""

NEW_TEXT_VECTORS = f"SELECT video_id, seq, embedding FROM {sql.accepted_submissions(sql.HASHED_SUBMISSIONS)}"

SEARCHABLE_VECTORS = f"""
SELECT video_id, embedding, seq AS added_seq FROM {sql.EXTENDED_CATALOG} WHERE {sql.is_valid_vector()}"""

UPDATED_CATALOG = f"""
SELECT video_id, title, category, coalesce(total, 1) AS popularity_score,
       seq IS NOT NULL AS is_new, {sql.is_valid_vector()} AS searchable
FROM {sql.EXTENDED_CATALOG} LEFT JOIN {sql.totals(sql.FULL_LOG)} USING (video_id)"""

PUBLISHED_CATALOG = f"""
SELECT video_id, seq AS added_seq, nullif(title, '') AS title, nullif(category, '') AS category,
       coalesce(total, 1) AS popularity_score, embedding
FROM (FROM {sql.HASHED_VIDEOS} UNION ALL BY NAME FROM {sql.accepted_submissions(sql.HASHED_SUBMISSIONS)})
LEFT JOIN {sql.totals(sql.FULL_LOG)} USING (video_id)"""


def _text_recommendations_query(dimension: int) -> str:
    requests = sql.with_hash_embedding("requests", "query_id", "query_text", dimension)
    videos = sql.with_hash_embedding("videos", "video_id", sql.VIDEO_TEXT, dimension)
    pairs = sql.pairs(requests, videos, compare=sql.ROUND_TEMPLATE, dimension=dimension)
    return f"(WITH {pairs}, {sql.ranked(compare=sql.ROUND_TEMPLATE)} {sql.SELECT_RECOMMENDATIONS})"


RECOMMENDATIONS_ACROSS_ENCODERS = f"""
SELECT query_id, wide.rank, video_id, narrow.rank AS old_rank, 1536 AS dim,
       wide.l2_sq, wide.final_score
FROM {_text_recommendations_query(1536)} wide LEFT JOIN {_text_recommendations_query(64)} narrow USING (query_id, video_id)"""
