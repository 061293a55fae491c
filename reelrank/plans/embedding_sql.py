"""DuckDB SQL reference queries for the embedding jobs."""

from reelrank.plans import shared_sql as sql

VIDEO_VECTORS = (
    f"SELECT video_id, {sql.VIDEO_TEXT} AS text, embedding FROM {sql.HASHED_VIDEOS}"
)

QUERY_VECTORS = f"SELECT query_id, embedding FROM {sql.HASHED_REQUESTS}"

OFFLINE_MODEL_VECTORS = f"""
SELECT 'video' AS source, video_id AS id, embedding, NULL::VARCHAR AS error FROM {sql.HASHED_VIDEOS}
UNION ALL SELECT 'request', query_id, embedding, NULL FROM {sql.HASHED_REQUESTS}"""
