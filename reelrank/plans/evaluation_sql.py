"""DuckDB SQL reference queries for the evaluation jobs."""

from reelrank.plans import shared_sql as sql
from reelrank.plans.recommendation_sql import SHOWN_PAIRS

POPULARITY_IMPACT = f"""
WITH {sql.pairs()}, {sql.ranked()}
SELECT query_id, (count(*) FILTER (rank <= k AND l2_rank > k))::INT AS promoted,
       bool_or(rank = 1 AND l2_rank > 1) AS top_changed,
       avg(cosine) FILTER (l2_rank <= k) AS cosine_before,
       avg(cosine) FILTER (rank <= k) AS cosine_after,
       avg(popularity_score) FILTER (l2_rank <= k) AS popularity_before,
       avg(popularity_score) FILTER (rank <= k) AS popularity_after
FROM ranked GROUP BY ALL"""

_RECOMMENDATIONS_BY_FACTOR = " UNION ALL ".join(
    f"""(WITH {sql.ranked(f"{factor} * k")}
         SELECT {factor} AS pool_factor, * FROM ranked WHERE rank <= k)"""
    for factor in (1, 2, 3)
)

RECOMMENDATIONS_BY_POOL_SIZE = f"""
WITH {sql.pairs()}, listed AS ({_RECOMMENDATIONS_BY_FACTOR}),
    standard AS (SELECT query_id, video_id, true AS shared FROM listed WHERE pool_factor = 2)
SELECT pool_factor, count(video_id) AS result_rows, count(DISTINCT video_id) AS distinct_videos,
       count(shared) AS shared_with_default,
       avg(cosine) AS mean_cosine, avg(popularity_score) AS mean_popularity
FROM (VALUES (1), (2), (3)) factors(pool_factor)
LEFT JOIN listed USING (pool_factor) LEFT JOIN standard USING (query_id, video_id)
GROUP BY ALL"""

VIDEO_EXPOSURE = f"""
WITH {sql.pairs()}, {sql.ranked()}
SELECT video_id, count(rank) AS times_retrieved, count(*) FILTER (rank <= k) AS times_listed,
       count(*) FILTER (rank = 1) AS times_first
FROM videos LEFT JOIN ranked USING (video_id) GROUP BY ALL"""

GOOD_MATCH_COUNTS = f"""
WITH {sql.pairs()}
SELECT query_id, max(cosine) AS best_cosine, count(*) FILTER (cosine >= 0.6) AS good_matches,
       good_matches < k AS underserved
FROM asked LEFT JOIN pairs USING (query_id, k) GROUP BY query_id, k"""

CLICK_RANKS_BY_WEIGHT = f"""
WITH {SHOWN_PAIRS},
    weights AS (SELECT unnest([0, 0.0002, 0.002, 0.02, 0.2])::DOUBLE AS weight),
    judged AS (
        SELECT query_id, video_id, bool_or(clicked) AS relevant
        FROM feedback WHERE clicked IS NOT NULL GROUP BY ALL),
    placed AS (
        SELECT weight, query_id, relevant,
               row_number() OVER (PARTITION BY weight, query_id ORDER BY
                   cosine + weight * coalesce(total, 1) DESC NULLS LAST, l2_sq, video_id) AS place
        FROM judged JOIN measured USING (query_id, video_id)
        LEFT JOIN {sql.totals()} USING (video_id), weights),
    firsts AS (SELECT weight, query_id, min(place) AS place FROM placed WHERE relevant GROUP BY ALL)
SELECT weight, count(place) AS judged_requests, avg(1 / place) AS mean_reciprocal_rank,
       avg((place <= 5)::DOUBLE) AS hit_rate
FROM weights LEFT JOIN firsts USING (weight) GROUP BY ALL"""

_ACTIVITY = """(
    UNPIVOT (SELECT user_id, count(log.user_id) AS events, count(DISTINCT video_id) AS videos,
                    sign(count(log.user_id))::BIGINT AS active
             FROM users LEFT JOIN {} log USING (user_id) GROUP BY ALL)
    ON events, videos, active INTO NAME metric VALUE amount)"""

ARM_EFFECTS = f"""
WITH measured AS (
    SELECT metric, md5('trial:' || user_id) >= '8' AS treated, b.amount AS x, d.amount AS y
    FROM {_ACTIVITY.format("interactions")} b
    JOIN {_ACTIVITY.format("watch_events")} d USING (user_id, metric)),
slopes AS (
    SELECT metric, coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta
    FROM measured GROUP BY ALL),
arms AS (
    SELECT metric, treated, count(*) AS users, avg(y) AS mean, avg(y - theta * x) AS adjusted,
           var_samp(y - theta * x) / count(*) AS variance
    FROM measured JOIN slopes USING (metric) GROUP BY ALL)
SELECT metric, coalesce(c.users, 0) AS control_users, coalesce(t.users, 0) AS treatment_users,
       c.mean AS control_mean, t.mean AS treatment_mean, t.adjusted - c.adjusted AS effect,
       sqrt(c.variance + t.variance) AS std_error
FROM (VALUES ('events'), ('videos'), ('active')) metrics(metric)
LEFT JOIN (FROM arms WHERE NOT treated) c USING (metric)
LEFT JOIN (FROM arms WHERE treated) t USING (metric)"""
