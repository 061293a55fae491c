"""DuckDB SQL reference queries for the API call jobs.

DuckDB's JSON parser is slightly more lenient than the service (it accepts NaN and trailing commas,
and keeps the first of duplicate keys), so such bodies are tested against Python's parser instead.
"""

_DEDUPLICATED_CALLS = """
    calls AS MATERIALIZED (
        SELECT DISTINCT call_id, endpoint,
               CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS body
        FROM api_calls)"""


def _has_field(name: str) -> str:
    return f"json_exists(body, '$.{name}')"


def _string_field(name: str) -> str:
    return f"if(json_type(body, '$.{name}') = 'VARCHAR', body ->> '$.{name}', NULL)"


def _integer_field(name: str) -> str:
    digits = f"coalesce({_string_field(name)}, regexp_replace(body ->> '$.{name}', '[.]0$', ''))"
    return f"TRY_CAST(regexp_extract({digits}, '^-?[0-9]+$') AS BIGINT)"


def _build_typed_calls_query(
    endpoint: str,
    required: dict[str, str],
    optional: dict[str, str],
    extra_checks: str = "",
) -> str:
    fields = required | optional
    return f"""
    WITH {_DEDUPLICATED_CALLS}
    SELECT call_id, {", ".join(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in fields)},
           reason
    FROM (SELECT call_id, {", ".join(f"{expr} AS {name}" for name, expr in fields.items())},
                 CASE WHEN body IS NULL THEN 'malformed'
                      WHEN NOT ({" AND ".join(map(_has_field, required))}) THEN 'missing_field'
                      WHEN {" OR ".join(f"{name} IS NULL" for name in fields)} THEN 'bad_type'
                      {extra_checks} END AS reason
          FROM calls WHERE endpoint = '{endpoint}')"""


_WIDE_REQUESTS = _build_typed_calls_query(
    "/recommend",
    {"query_text": _string_field("query_text")},
    {"top_k": f"if({_has_field('top_k')}, {_integer_field('top_k')}, 5)"},
    "WHEN top_k NOT BETWEEN 1 AND 2147483647 THEN 'bad_top_k'",
)
TYPED_REQUESTS = f"SELECT * REPLACE (top_k::INT AS top_k) FROM ({_WIDE_REQUESTS})"

TYPED_INTERACTIONS = _build_typed_calls_query(
    "/log_interaction",
    {"user_id": _integer_field("user_id"), "video_id": _integer_field("video_id")},
    {
        "watch_count": f"if({_has_field('watch_count')}, {_integer_field('watch_count')}, 1)"
    },
)

TYPED_VIDEOS = _build_typed_calls_query(
    "/add_video",
    {
        "video_id": _integer_field("video_id"),
        "title": _string_field("title"),
        "category": _string_field("category"),
    },
    {},
)

TRAFFIC_BY_HOUR = """
SELECT clock::DATE AS day, hour(clock)::INT AS hour,
       CASE WHEN endpoint IN ('/recommend', '/log_interaction', '/add_video') THEN endpoint
            ELSE 'other' END AS endpoint,
       count(*) AS calls, sum(deliveries - 1)::BIGINT AS redeliveries,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT call_id, endpoint, body, make_timestamp(epoch_us(received_at)) AS clock,
             count(*) AS deliveries
      FROM api_calls GROUP BY ALL)
GROUP BY ALL"""
