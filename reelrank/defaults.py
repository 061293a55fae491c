"""Business rules for the recommender: constants that affect job results."""

# Vector dimension of the embedding service and the built-in encoder.
DIMENSION = 64

# Defaults for omitted request fields, and the popularity of a video before its first watch.
TOP_K = 5
DEFAULT_WATCH_COUNT = 1
DEFAULT_POPULARITY = 1

# A request retrieves POOL_FACTOR * top_k videos, scored cosine + POPULARITY_WEIGHT * popularity.
POOL_FACTOR = 2
POPULARITY_WEIGHT = 0.02

# Templates for the response messages returned to callers.
LOGGED_MESSAGE = "Logged interaction for user=%d, video=%d (watch_count=%d)."
ADDED_MESSAGE = "Video %d added successfully."
DUPLICATE_MESSAGE = "Video ID %d already exists."
