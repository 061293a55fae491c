"""Text encoders and helpers for embedding videos and requests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from reelrank import defaults
from reelrank.functions.fields import tokenize, video_text
from reelrank.functions.matrices import to_vectors, normalize_rows
from reelrank.functions.vectors import is_valid_vector
from reelrank.sources.scratch import materialize

# Size limits, in vector components, for each worker's token cache and for each summed chunk.
_MAX_CACHED_COMPONENTS = 2**26
_COMPONENTS_PER_CHUNK = 2**20

# Maps the first byte of a digest to +1 or -1, as a signed byte.
_BYTE_TO_SIGN = b"\x01" * 128 + b"\xff" * 128


class Encoder(Protocol):
    """Encodes text as vectors, which are comparable only for the same ``name`` and ``dimension``.

    If ``tie_decimals`` is set, distances equal to that many decimal places are treated as ties.
    """

    name: str
    dimension: int
    tie_decimals: int | None

    def encode(self, text: Column) -> Column:
        """Return a column of float32 vectors, with null for texts that have no embedding."""


@lru_cache(1)
def _get_token_vectorizer(dimension: int) -> Callable[[str], bytes]:
    """Return a memoized token-to-vector function that each worker reuses across tasks."""
    suffixes = [f":{component}".encode() for component in range(dimension)]

    @lru_cache(min(2**18, _MAX_CACHED_COMPONENTS // dimension))
    def vectorize_token(token: str) -> bytes:
        """Return +1 per component if MD5 of ``token:component`` starts with hex 0-7, else -1."""
        token_hash = hashlib.md5(token.encode(), usedforsecurity=False)
        digests = []
        for suffix in suffixes:
            component_hash = token_hash.copy()
            component_hash.update(suffix)
            digests.append(component_hash.digest())
        return b"".join(digests)[:: token_hash.digest_size].translate(_BYTE_TO_SIGN)

    return vectorize_token


def make_token_hasher(dimension: int) -> Callable[[pa.ListArray], pa.ListArray]:
    """Build a function that maps token lists to embeddings, caching the per-token vectors.

    Tokens are summed in fixed-size chunks to bound memory use regardless of text length.
    """
    vectorize_token = _get_token_vectorizer(dimension)
    chunk_size = max(1, _COMPONENTS_PER_CHUNK // dimension)

    def hash_tokens(token_lists: pa.ListArray) -> pa.ListArray:
        tokens = token_lists.flatten()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        sums = np.zeros((len(token_lists), dimension))
        for offset in range(0, len(tokens), chunk_size):
            chunk = tokens[offset : offset + chunk_size].dictionary_encode()
            sign_bytes = b"".join(map(vectorize_token, chunk.dictionary.to_pylist()))
            signs = np.frombuffer(sign_bytes, np.int8).reshape(-1, dimension)[
                chunk.indices.to_numpy()
            ]
            row_indices, row_starts = np.unique(
                text_indices[offset : offset + chunk_size], return_index=True
            )
            sums[row_indices] += np.add.reduceat(signs, row_starts, dtype=np.int32)
        return to_vectors(
            normalize_rows(sums).astype(np.float32), missing=~sums.any(axis=1)
        )

    return hash_tokens


@dataclass(frozen=True)
class TokenHashEncoder:
    """Built-in, model-free encoder that captures token overlap rather than semantic similarity.

    Each token hashes to a fixed vector of +1 and -1, and a text's embedding is the L2-normalized
    sum of its token vectors. Workers cache token vectors locally, so no vocabulary is shuffled.
    """

    dimension: int = defaults.DIMENSION
    name: str = "token-hash"
    # Integer sums often produce tied distances, which would differ only by float32 rounding error.
    tie_decimals: int | None = 6

    def encode(self, text: Column) -> Column:
        """Return each text's embedding, or null if it has no tokens."""
        dimension = self.dimension

        @arrow_udf("array<float>")
        def hash_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = make_token_hasher(dimension)
            chunk_size = max(1, _COMPONENTS_PER_CHUNK // dimension)
            for batch in batches:
                yield from (
                    hasher(batch[offset : offset + chunk_size])
                    for offset in range(0, len(batch), chunk_size)
                )

        return hash_tokens(tokenize(text))


@dataclass(frozen=True)
class PrecomputedEncoder:
    """Reads vectors precomputed by an external service from the ``embedding`` column.

    ``stand_in`` is an optional fallback encoder that approximates the service for rows whose
    vector is missing or invalid.
    """

    dimension: int = defaults.DIMENSION
    name: str = "delivered"
    tie_decimals: int | None = None
    stand_in: Encoder | None = None

    def encode(self, text: Column) -> Column:
        """Return the precomputed vector as float32, using any fallback encoder if it is invalid."""
        precomputed = col("embedding").cast("array<float>")
        if self.stand_in is None:
            return precomputed
        is_invalid = ~is_valid_vector(precomputed, self.dimension)
        return when(is_invalid, self.stand_in.encode(when(is_invalid, text))).otherwise(
            precomputed
        )


TOKEN_HASH = TokenHashEncoder()
PRECOMPUTED = PrecomputedEncoder()


def fallback_encoder_name(encoder: Encoder) -> Column:
    """Return the fallback encoder's name if a row needs it, else null. Evaluate before encoding."""
    if not isinstance(encoder, PrecomputedEncoder) or encoder.stand_in is None:
        return lit(None).cast("string")
    precomputed = col("embedding").cast("array<float>")
    return when(~is_valid_vector(precomputed, encoder.dimension), encoder.stand_in.name)


def encode_videos(videos: DataFrame, encoder: Encoder = TOKEN_HASH) -> DataFrame:
    """Add or overwrite each video's ``embedding``, from its title and category."""
    return videos.withColumn("embedding", encoder.encode(video_text()))


def encode_requests(requests: DataFrame, encoder: Encoder = TOKEN_HASH) -> DataFrame:
    """Add or overwrite each request's ``embedding``, from its raw ``query_text``."""
    return requests.withColumn("embedding", encoder.encode(col("query_text")))


def encode_requests_once(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Like :func:`encode_requests`, but materialize computed embeddings to avoid re-encoding."""
    encoded = encode_requests(requests, encoder)
    return encoded if isinstance(encoder, PrecomputedEncoder) else materialize(encoded)
