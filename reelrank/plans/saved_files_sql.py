"""DuckDB reference queries for the CSV jobs."""

from reelrank.plans import shared_sql as sql

_CSV_RECORD_PATTERN = """'(?:"[^"]*"|[^"\\n])+'"""
_CSV_FIELD_PATTERN = """'("(?:[^"]|"")*"|[^,]*),'"""

_RECORDS = f"""
    lines AS (
        SELECT file_name, dataset, place, regexp_replace(line, '\\r$', '') AS text
        FROM csv_files, unnest(regexp_extract_all(content, {_CSV_RECORD_PATTERN}))
                        WITH ORDINALITY found(line, place)
        WHERE text <> ''),
    split AS (
        SELECT *, list_transform(regexp_extract_all(text || ',', {_CSV_FIELD_PATTERN}, 1),
                      lambda c: nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')) cells
        FROM lines),
    records AS MATERIALIZED (
        SELECT file_name, dataset, place, cells, first(cells) OVER one_file AS names FROM split
        WINDOW one_file AS (PARTITION BY file_name ORDER BY place)
        QUALIFY row_number() OVER one_file > 1)"""


def _string_field(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def _integer_field(name: str) -> str:
    return f"TRY_CAST(regexp_extract({_string_field(name)}, '^-?[0-9]+$') AS BIGINT)"


_VIDEOS = f"""
    SELECT file_name, place, {_integer_field("video_id")} AS video_id,
           {_string_field("title")} AS title, {_string_field("category")} AS category
    FROM records WHERE dataset = 'videos' AND video_id IS NOT NULL"""

_LOG_COLUMNS = ("user_id", "video_id", "watch_count")
_LOG = f"""
    SELECT file_name, {", ".join(f"{_integer_field(name)} AS {name}" for name in _LOG_COLUMNS)}
    FROM records WHERE dataset = 'interactions'
    {" ".join(f"AND ({name} IS NULL) = ({_string_field(name)} IS NULL)" for name in _LOG_COLUMNS)}"""

SAVED_VIDEOS = f"WITH {_RECORDS} SELECT * EXCLUDE (place) FROM ({_VIDEOS})"
SAVED_INTERACTIONS = f"WITH {_RECORDS} {_LOG}"

RESTORED_CATALOG = f"""
WITH {_RECORDS}
SELECT video_id, title, category, coalesce(total, 1) AS popularity_score
FROM ({_VIDEOS}) LEFT JOIN {sql.totals(f"({_LOG})")} USING (video_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY file_name, place) = 1"""

EXPORTED_RECORDS = """
SELECT 'users' AS dataset, user_id, nullif(preferred_category, '') AS preferred_category FROM users
UNION ALL BY NAME
SELECT 'videos' AS dataset, video_id, nullif(title, '') AS title, nullif(category, '') AS category
FROM videos
UNION ALL BY NAME
SELECT 'interactions' AS dataset, user_id, video_id, watch_count FROM interactions"""

RELOADED_CATALOG = f"""
SELECT video_id, nullif(title, '') AS title, nullif(category, '') AS category,
       coalesce(total, 1) AS popularity_score, if({sql.is_valid_vector()}, embedding, NULL) AS embedding
FROM videos LEFT JOIN {sql.totals()} USING (video_id)"""

DEMO_INTERACTIONS = """
SELECT user_id, video_id, 'Category_' || (user_id % 3 + 1) AS preferred_category,
       'Video_' || video_id AS title, 'Category_' || (video_id % 3 + 1) AS category,
       if(user_id % 3 = video_id % 3, 3, 1)::BIGINT AS watch_count
FROM (SELECT row_number() OVER () AS user_id FROM users), range(1, 11) numbers(video_id)"""

EXPORTED_STATE = f"""
WITH listed AS (
    SELECT video_id, title, category FROM videos
    UNION ALL SELECT video_id, title, category FROM {sql.accepted_submissions(sql.HASHED_SUBMISSIONS)}),
watched AS (
    SELECT video_id, coalesce(sum(watch_count), 0)::BIGINT AS total, count(*) AS log_rows,
           count(DISTINCT user_id) AS viewers
    FROM (SELECT user_id, video_id, watch_count FROM interactions
          UNION ALL SELECT user_id, video_id, coalesce(watch_count, 1) FROM watch_events)
    WHERE video_id IS NOT NULL GROUP BY video_id)
SELECT video_id, listed.video_id IS NOT NULL AS in_catalog, nullif(title, '') AS title,
       nullif(category, '') AS category,
       if(in_catalog, coalesce(total, 1), NULL) AS popularity_score,
       coalesce(log_rows, 0) AS log_rows, coalesce(viewers, 0) AS viewers
FROM listed FULL JOIN watched USING (video_id)"""
