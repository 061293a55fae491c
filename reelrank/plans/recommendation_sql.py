"""DuckDB SQL reference queries for the recommendation jobs."""

from reelrank.plans import shared_sql as sql

RECOMMENDATIONS = f"WITH {sql.pairs()}, {sql.ranked()} {sql.SELECT_RECOMMENDATIONS}"

TEXT_RECOMMENDATIONS = f"""
WITH {sql.pairs(sql.HASHED_REQUESTS, sql.HASHED_VIDEOS, compare=sql.ROUND_TEMPLATE)},
     {sql.ranked(compare=sql.ROUND_TEMPLATE)}
{sql.SELECT_RECOMMENDATIONS}"""

TOP_THREE_OF_FIVE = f"""
WITH {sql.pairs(k="3")}, {sql.ranked(pool="5")}
SELECT query_id, rank, video_id, title, l2_rank AS pool_rank, popularity_score, final_score
FROM ranked WHERE rank <= k"""

TOP_TWENTY_CANDIDATES = f"""
WITH {sql.pairs(k="20")}, {sql.ranked(pool="k")}
SELECT query_id, l2_rank AS rank, video_id, title, category, popularity_score, l2_sq FROM ranked"""

SHOWN_PAIRS = f"""
    shown AS (SELECT DISTINCT query_id, video_id FROM feedback),
    both_vectors AS MATERIALIZED (
        SELECT query_id, video_id, r.embedding::DOUBLE[] AS q, c.embedding::DOUBLE[] AS v
        FROM shown JOIN requests r USING (query_id) JOIN videos c USING (video_id)
        WHERE {sql.is_valid_vector("r.embedding")} AND {sql.is_valid_vector("c.embedding")}),
    measured AS (
        SELECT query_id, video_id, {sql.l2_sq("q", "v")} AS l2_sq, {sql.cosine("q", "v")} AS cosine
        FROM both_vectors)"""

PAIR_SCORES = (
    f"WITH {SHOWN_PAIRS} SELECT *, cosine + 0.02::DOUBLE AS final_score FROM measured"
)

RERANKED_FEEDBACK = f"""
WITH {SHOWN_PAIRS}
SELECT query_id, video_id, cosine + 0.02::DOUBLE * coalesce(total, 1) AS final_score,
       row_number() OVER (PARTITION BY query_id
           ORDER BY final_score DESC NULLS LAST, l2_sq NULLS LAST, video_id)::INT AS rank
FROM shown LEFT JOIN measured USING (query_id, video_id)
LEFT JOIN {sql.totals()} USING (video_id)"""

RECOMMENDATIONS_AS_OF_ARRIVAL = f"""
WITH {sql.pairs(videos=sql.EXTENDED_CATALOG, visible="seq IS NULL OR seq < query_id")},
    watches AS (
        SELECT video_id, NULL AS seq, total AS added FROM {sql.totals()}
        UNION ALL SELECT video_id, seq, coalesce(watch_count, 1) FROM watch_events),
    scored AS (
        SELECT query_id, video_id, l2_sq,
               coalesce((SELECT sum(added) FROM watches w
                         WHERE w.video_id = p.video_id AND (w.seq IS NULL OR w.seq < p.query_id)),
                        1)::BIGINT AS popularity_score,
               cosine
        FROM pairs p WHERE l2_rank <= 2 * k)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id
           ORDER BY final_score DESC NULLS LAST, l2_sq, video_id)::INT AS rank,
       video_id, popularity_score, l2_sq, final_score
FROM (SELECT *, cosine + 0.02::DOUBLE * popularity_score AS final_score FROM scored)
JOIN asked USING (query_id) QUALIFY rank <= k"""

RECOMMENDATIONS_AFTER_UPDATES = f"""
WITH {sql.pairs(videos=sql.EXTENDED_CATALOG)}, {sql.ranked(log=sql.FULL_LOG)} {sql.SELECT_RECOMMENDATIONS}"""

RANK_CHANGES = f"""
SELECT query_id, video_id, before.rank AS old_rank, after.rank AS new_rank
FROM ({RECOMMENDATIONS}) before
FULL JOIN ({RECOMMENDATIONS_AFTER_UPDATES}) after USING (query_id, video_id)
WHERE old_rank IS DISTINCT FROM new_rank"""
