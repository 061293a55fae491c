"""DuckDB reference queries for the final results of the streaming jobs, independent of batching."""

from reelrank.plans import calls_sql, popularity_sql, recommendation_sql
from reelrank.plans import shared_sql as sql

FINAL_TOTALS = (
    f"SELECT video_id, total AS popularity_score FROM {sql.totals(sql.FULL_LOG)}"
)

STREAMED_RECEIPTS = f"SELECT * EXCLUDE (message) FROM ({popularity_sql.EVENT_RECEIPTS})"

STREAMED_ANSWERS = recommendation_sql.RECOMMENDATIONS_AFTER_UPDATES

CATEGORY_LEADERS = f"""
SELECT name AS category,
       row_number() OVER (PARTITION BY name ORDER BY popularity_score DESC, video_id)::INT AS rank,
       video_id, popularity_score
FROM (SELECT {sql.clean("category")} AS name, video_id, coalesce(total, 1) AS popularity_score
      FROM videos LEFT JOIN {sql.totals(sql.FULL_LOG)} USING (video_id) WHERE name <> '')
QUALIFY rank <= 5"""

DAILY_TRENDING = """
SELECT day, row_number() OVER (PARTITION BY day ORDER BY watches DESC, video_id)::INT AS rank,
       video_id, watches, events
FROM (SELECT make_timestamp(epoch_us(sent_at))::DATE AS day, video_id,
             sum(coalesce(watch_count, 1))::BIGINT AS watches, count(*) AS events
      FROM watch_events WHERE sent_at IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""

ACCEPTED_VIDEOS = f"""
SELECT video_id, seq, title, category, embedding FROM {sql.accepted_submissions(sql.HASHED_SUBMISSIONS)}"""

_VALIDATION_RESULTS = " UNION ALL ".join(
    f"SELECT call_id, if(reason IS NULL, 'accepted', 'rejected') AS verdict FROM ({typed_query})"
    for typed_query in (
        calls_sql.TYPED_REQUESTS,
        calls_sql.TYPED_INTERACTIONS,
        calls_sql.TYPED_VIDEOS,
    )
)

CALL_OUTCOMES = f"""
SELECT DISTINCT call_id, endpoint, coalesce(verdict, 'unknown_endpoint') AS outcome
FROM api_calls LEFT JOIN ({_VALIDATION_RESULTS}) USING (call_id)"""
