"""DuckDB SQL reference queries for the popularity jobs."""

from reelrank.plans import shared_sql as sql

WATCHES_PER_VIDEO = """
SELECT video_id, coalesce(sum(watch_count), 0)::BIGINT AS popularity_score, count(*) AS log_rows,
       avg(watch_count) AS mean_watch_count
FROM interactions WHERE video_id IS NOT NULL GROUP BY ALL"""

CATALOG_WITH_POPULARITY = f"""
SELECT video_id, title, category, total AS logged_total, coalesce(total, 1) AS popularity_score
FROM videos LEFT JOIN {sql.totals()} USING (video_id)"""

HISTORY_OF_TOUCHED_VIDEOS = """
SELECT user_id, video_id, watch_count FROM interactions SEMI JOIN watch_events USING (video_id)"""

EXTENDED_LOG = f"SELECT * FROM {sql.FULL_LOG}"

EVENT_RECEIPTS = f"""
SELECT seq, user_id, video_id, added AS watch_count,
       (coalesce(total, 0) + sum(added) OVER (PARTITION BY video_id ORDER BY seq))::BIGINT
           AS current_popularity,
       'Logged interaction for user=' || user_id || ', video=' || video_id
           || ' (watch_count=' || added || ').' AS message
FROM (SELECT *, coalesce(watch_count, 1) AS added FROM watch_events)
LEFT JOIN {sql.totals()} USING (video_id)"""

RECEIPTS_BY_WEEK = f"""
SELECT seq, period_start, user_id, video_id, added AS watch_count,
       (coalesce(total, 0) + sum(added) OVER (
           PARTITION BY video_id ORDER BY period_start NULLS LAST, seq))::BIGINT
           AS current_popularity
FROM (SELECT *, coalesce(watch_count, 1) AS added,
             DATE '1970-01-01' + 7 * floor(epoch(sent_at) / 604800)::INT AS period_start
      FROM watch_events)
LEFT JOIN {sql.totals()} USING (video_id)"""

CHANGED_TOTALS = f"""
SELECT video_id, before.total AS old_total, after.total AS new_total,
       video_id IN (SELECT video_id FROM videos) AS in_catalog
FROM {sql.totals(sql.FULL_LOG)} after LEFT JOIN {sql.totals()} before USING (video_id)
SEMI JOIN watch_events USING (video_id)"""

VIDEO_PAGE_RANK = """
WITH RECURSIVE
    views AS (
        SELECT DISTINCT user_id, video_id FROM interactions
        WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND watch_count > 0),
    links AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY is_video, node) AS degree
        FROM (SELECT true AS is_video, video_id AS node, user_id AS target FROM views
              UNION ALL SELECT false, user_id, video_id FROM views)),
    nodes AS MATERIALIZED (SELECT DISTINCT is_video, node, degree FROM links),
    scores(step, is_video, node, score) AS (
        SELECT 0, is_video, node, 1 / (SELECT count(*) FROM nodes) FROM nodes
        UNION ALL
        SELECT step + 1, NOT is_video, target,
               0.15::DOUBLE / (SELECT count(*) FROM nodes) + 0.85::DOUBLE * sum(score / degree)
        FROM scores JOIN links USING (is_video, node) WHERE step < 20
        GROUP BY step, is_video, target)
SELECT node AS video_id, degree AS viewers, score
FROM scores JOIN nodes USING (is_video, node) WHERE is_video AND step = 20"""
