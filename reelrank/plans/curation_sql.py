"""DuckDB SQL reference queries for the curation jobs."""

from reelrank.plans import shared_sql as sql

UNKNOWN_IDS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS kind, {entity}_id AS id, count(*) AS log_rows,
               coalesce(sum(watch_count), 0)::BIGINT AS watches
        FROM interactions ANTI JOIN {entity}s USING ({entity}_id) WHERE id IS NOT NULL GROUP BY ALL"""
    for entity in ("user", "video")
)

MISCATEGORISED_VIDEOS = f"""
WITH filed AS MATERIALIZED (
    SELECT video_id, {sql.clean("category")} AS own, v FROM {sql.NONZERO_VECTOR_VIDEOS} WHERE own <> ''),
centres AS (
    SELECT own AS name, list(element ORDER BY i) AS centre
    FROM (SELECT own, i, avg(v[i]) AS element FROM filed, range(1, 65) elements(i) GROUP BY ALL)
    GROUP BY ALL)
SELECT video_id, own AS category, max(cosine) FILTER (name = own) AS own_cosine,
       first(name ORDER BY cosine DESC NULLS LAST, name) AS nearest_category,
       max(cosine) AS nearest_cosine
FROM (SELECT video_id, own, name, {sql.cosine("v", "centre")} AS cosine FROM filed, centres)
GROUP BY ALL HAVING nearest_cosine > own_cosine"""
