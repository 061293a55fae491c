"""DuckDB expressions and common table expressions (CTEs) shared by the jobs' reference queries."""

from __future__ import annotations

VIDEO_TEXT = "concat_ws(' ', title, category)"


def is_valid_vector(vector: str = "embedding", dimension: int | str = 64) -> str:
    """Build a predicate that the vector has exactly ``dimension`` values, all finite as float32."""
    finite_values = f"list_filter({vector}, lambda x: isfinite(TRY_CAST(x AS FLOAT)))"
    return f"coalesce(len({vector}) = {dimension} AND len({finite_values}) = {dimension}, false)"


def l2_sq(left: str, right: str) -> str:
    """Build an expression for the squared L2 distance between two lists of doubles."""
    squared_diff = "lambda p: (p[1] - p[2]) * (p[1] - p[2])"
    return f"list_sum(list_transform(list_zip({left}, {right}), {squared_diff}))"


def cosine(left: str, right: str) -> str:
    """Build the cosine similarity of two lists of doubles; null if either is a zero vector."""
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"list_dot_product({left}, {right}) / nullif({norm_product}, 0)"


def clean(category: str) -> str:
    """Normalize a category: trim spaces, lowercase it and replace null with an empty string."""
    return f"coalesce(lower(trim({category}, ' ')), '')"


def with_hash_embedding(table: str, key: str, text: str, dimension: int = 64) -> str:
    """Build a subquery replacing ``table``'s embedding with the token-hash encoding of ``text``."""
    return f"""(
        SELECT {table}.* EXCLUDE (embedding),
               list_transform(s, lambda x: (x / norm)::FLOAT) AS embedding
        FROM {table} LEFT JOIN (
            SELECT {key}, list(component ORDER BY i)::DOUBLE[] AS s,
                   sqrt(sum(component * component)) AS norm
            FROM (SELECT {key}, i, sum(if(md5(token || ':' || i) < '8', 1, -1)) AS component
                  FROM (SELECT {key}, unnest(regexp_extract_all(lower({text}), '[a-z0-9_]+')) token
                        FROM {table}), range({dimension}) components(i)
                  GROUP BY ALL)
            GROUP BY ALL) USING ({key}))"""


HASHED_VIDEOS = with_hash_embedding("videos", "video_id", VIDEO_TEXT)
HASHED_REQUESTS = with_hash_embedding("requests", "query_id", "query_text")
HASHED_SUBMISSIONS = with_hash_embedding("video_submissions", "seq", VIDEO_TEXT)

COMMON_DIMENSION = """(
    SELECT len(embedding) AS length FROM videos WHERE length > 0
    GROUP BY ALL ORDER BY count(*) DESC, length LIMIT 1)"""

FULL_LOG = """(
    SELECT user_id, video_id, watch_count FROM interactions
    UNION ALL SELECT user_id, video_id, coalesce(watch_count, 1) FROM watch_events)"""

NONZERO_VECTOR_VIDEOS = f"""(
    SELECT video_id, category, embedding::DOUBLE[] AS v FROM videos
    WHERE {is_valid_vector()} AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""


def accepted_submissions(submissions: str = "video_submissions") -> str:
    """Build a subquery for the first submission with a valid vector per ID not in ``videos``."""
    return f"""(
        SELECT video_id, title, category, embedding::FLOAT[] AS embedding, seq FROM {submissions}
        WHERE {is_valid_vector()} AND video_id NOT IN (SELECT video_id FROM videos)
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY seq) = 1)"""


EXTENDED_CATALOG = f"(FROM videos UNION ALL BY NAME FROM {accepted_submissions()})"


def totals(log: str = "interactions") -> str:
    """Build a subquery for the total watch count per video in ``log``."""
    return f"""(
        SELECT video_id, coalesce(sum(watch_count), 0)::BIGINT AS total
        FROM {log} WHERE video_id IS NOT NULL GROUP BY ALL)"""


def pairs(
    requests: str = "requests",
    videos: str = "videos",
    k: str = "coalesce(top_k, 5)",
    compare: str = "{}",
    visible: str = "true",
    dimension: int | str = 64,
) -> str:
    """Build the ``pairs`` CTE: all request-video pairs, scored and ranked by both L2 and cosine.

    ``compare`` is a format template applied to scores before ordering, e.g. to round them.
    """
    is_valid = is_valid_vector(dimension=dimension)
    return f"""
    asked AS MATERIALIZED (
        SELECT query_id, embedding::DOUBLE[] AS q, ({k})::BIGINT AS k
        FROM {requests} WHERE {is_valid} AND {k} >= 1),
    searchable AS MATERIALIZED (
        SELECT * EXCLUDE (embedding), embedding::DOUBLE[] AS v FROM {videos} WHERE {is_valid}),
    pairs AS (
        SELECT *,
               row_number() OVER (PARTITION BY query_id
                   ORDER BY {compare.format("l2_sq")}, video_id)::INT AS l2_rank,
               row_number() OVER (PARTITION BY query_id
                   ORDER BY {compare.format("cosine")} DESC NULLS LAST, video_id)::INT AS cos_rank
        FROM (SELECT * EXCLUDE (q, v), {l2_sq("q", "v")} AS l2_sq, {cosine("q", "v")} AS cosine
              FROM asked JOIN searchable ON {visible}))"""


def ranked(pool: str = "2 * k", log: str = "interactions", compare: str = "{}") -> str:
    """Build the ``ranked`` CTE: candidates from ``pairs``, re-ranked by cosine and popularity."""
    return f"""
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY query_id
                      ORDER BY {compare.format("final_score")} DESC NULLS LAST,
                               {compare.format("l2_sq")}, video_id)::INT AS rank
        FROM (SELECT pairs.*, coalesce(total, 1) AS popularity_score,
                     cosine + 0.02::DOUBLE * popularity_score AS final_score
              FROM pairs LEFT JOIN {totals(log)} USING (video_id)
              WHERE l2_rank <= {pool}))"""


ROUND_TEMPLATE = "round({}, 6)"

SELECT_RECOMMENDATIONS = """
    SELECT query_id, rank, video_id, title, category, l2_sq, final_score
    FROM ranked WHERE rank <= k"""
