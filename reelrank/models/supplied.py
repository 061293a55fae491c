"""Encoder adapter for a user-supplied language model, hosted or local."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelrank import defaults
from reelrank.functions.fields import TOKEN_PATTERN
from reelrank.operators.encoders import TOKEN_HASH, make_token_hasher

# Returns one vector per text, in order. None means that a text has no vector.
EmbedTexts = Callable[[list[str]], Sequence[Sequence[float] | None]]

_EMBED_RESULT_TYPE = pa.struct(
    {"embedding": pa.list_(pa.float32()), "error": pa.string()}
)
_EmbedResult = tuple[np.ndarray | None, str | None]


@dataclass(frozen=True)
class CustomModelEncoder:
    """Encoder backed by a client or model that each task initializes once by calling ``load``.

    Each batch of ``batch_size`` texts is tried up to ``attempts`` times, with exponential backoff
    starting at ``pause_seconds``. Its texts are then retried individually to isolate bad inputs.
    After ``outage_after`` consecutive failed texts, the model is assumed down and the task fails.
    """

    name: str
    dimension: int
    load: Callable[[], EmbedTexts]
    batch_size: int = 128
    attempts: int = 3
    pause_seconds: float = 1.0
    outage_after: int = 500
    tie_decimals: int | None = None

    def _call(self, embed: EmbedTexts, texts: list[str]) -> list[_EmbedResult]:
        raw_vectors = embed(texts)
        if len(raw_vectors) != len(texts):
            raise ValueError(
                f"{len(raw_vectors)} vectors came back for {len(texts)} texts"
            )
        vectors = [
            None if raw is None else np.asarray(raw, np.float32) for raw in raw_vectors
        ]
        for vector in (vector for vector in vectors if vector is not None):
            if vector.shape != (self.dimension,) or not np.isfinite(vector).all():
                raise ValueError(f"a vector is not {self.dimension} finite numbers")
        return [(vector, None) for vector in vectors]

    def _keep_trying(
        self, embed: EmbedTexts, texts: list[str], attempts: int
    ) -> list[_EmbedResult]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                return self._call(embed, texts)
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        if len(texts) == 1:
            return [(None, last_error)]
        return [self._keep_trying(embed, [text], attempts=1)[0] for text in texts]

    def _outcomes(self, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        embed, consecutive_failures = self.load(), 0
        for batch in batches:
            dict_encoded = batch.dictionary_encode()
            unique_texts = dict_encoded.dictionary.to_pylist()
            results = []
            for start in range(0, len(unique_texts), self.batch_size):
                request_batch = unique_texts[start : start + self.batch_size]
                for vector, error in self._keep_trying(
                    embed, request_batch, self.attempts
                ):
                    consecutive_failures = consecutive_failures + 1 if error else 0
                    if consecutive_failures >= self.outage_after:
                        raise RuntimeError(
                            f"model {self.name!r} keeps failing: {error}"
                        )
                    results.append((vector, error))
            yield pa.array(results, _EMBED_RESULT_TYPE).take(dict_encoded.indices)

    def try_encode(self, text: Column) -> Column:
        """Return a struct of each text's ``embedding`` and, if encoding failed, the ``error``."""

        @arrow_udf("embedding ARRAY<FLOAT>, error STRING")
        def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._outcomes(batches)

        # Model calls cost money, and Spark may evaluate a deterministic UDF more than once.
        return call_model.asNondeterministic()(text)

    def encode(self, text: Column) -> Column:
        """Return each text's embedding, failing the job if any text exhausts its retries."""
        return replace(self, outage_after=1).try_encode(text)["embedding"]


def _load_token_hasher() -> EmbedTexts:
    hash_tokens = make_token_hasher(defaults.DIMENSION)

    def embed(texts: list[str]) -> Sequence[Sequence[float] | None]:
        token_lists = [re.findall(TOKEN_PATTERN, text.lower()) for text in texts]
        return hash_tokens(pa.array(token_lists, pa.list_(pa.string()))).to_numpy(
            zero_copy_only=False
        )

    return embed


# The built-in encoder wrapped as a custom model. Requires no network access or weights.
OFFLINE_MODEL = CustomModelEncoder(
    TOKEN_HASH.name,
    TOKEN_HASH.dimension,
    _load_token_hasher,
    tie_decimals=TOKEN_HASH.tie_decimals,
)
