"""DuckDB SQL reference queries for the personalized recommendation jobs."""

from reelrank.plans import shared_sql as sql

USER_PREFERENCE_VECTORS = f"""
WITH liked AS MATERIALIZED (
    SELECT user_id, weight, embedding::DOUBLE[] AS v
    FROM (SELECT user_id, video_id, sum(watch_count) AS weight FROM interactions GROUP BY ALL)
    JOIN videos USING (video_id) WHERE user_id IS NOT NULL AND weight > 0 AND {sql.is_valid_vector()})
SELECT user_id, videos_used, total_weight, list(element ORDER BY i) AS taste
FROM (SELECT user_id, i, count(*) AS videos_used, sum(weight)::BIGINT AS total_weight,
             sum(weight * v[i]) / sum(weight) AS element
      FROM liked, range(1, 65) elements(i) GROUP BY ALL)
GROUP BY ALL"""

POPULAR_IN_PREFERRED_CATEGORY = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id
                    ORDER BY coalesce(total, 1) DESC, video_id)::INT AS rank,
       video_id, coalesce(total, 1) AS popularity_score
FROM users JOIN videos ON nullif({sql.clean("preferred_category")}, '') = {sql.clean("category")}
LEFT JOIN {sql.totals()} USING (video_id)
ANTI JOIN interactions USING (user_id, video_id)
QUALIFY rank <= 5"""

AUDIENCE_OVERLAPS = """
WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS viewers
    FROM (SELECT DISTINCT user_id, video_id FROM interactions SEMI JOIN videos USING (video_id)
          WHERE user_id IS NOT NULL AND watch_count > 0))
SELECT video_id, row_number() OVER (PARTITION BY video_id
                     ORDER BY jaccard DESC, other_video_id)::INT AS rank,
       other_video_id, shared_viewers, jaccard
FROM (SELECT a.video_id, b.video_id AS other_video_id, count(*) AS shared_viewers,
             count(*) / (max(a.viewers + b.viewers) - count(*)) AS jaccard
      FROM views a JOIN views b ON a.user_id = b.user_id AND a.video_id <> b.video_id GROUP BY ALL)
QUALIFY rank <= 5"""

WATCHES_BY_PREFERENCE = f"""
SELECT *, log_rows / sum(log_rows) OVER (PARTITION BY preferred_category) AS row_share
FROM (SELECT {sql.clean("preferred_category")} AS preferred_category,
             {sql.clean("category")} AS category, count(*) AS log_rows,
             count(DISTINCT user_id) AS viewers, coalesce(sum(watch_count), 0)::BIGINT AS watches
      FROM interactions JOIN users USING (user_id) JOIN videos USING (video_id) GROUP BY ALL)"""
