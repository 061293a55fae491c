"""Encode text to token ids with the ``tokenizers`` library, caching recently encoded words."""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.llm import arrays
from reelrank.llm.arrays import Flat

# The word cache is indexed by a hash table and is cleared entirely once it exceeds this size.
_REMEMBERED_BYTES = 72 * 2**20
_SLOT_BITS = 23

_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256

# Bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def is_plain_byte_level_bpe(definition: str) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens never cross word boundaries."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            set(token["content"]) & set(" ,.\n")
            or not token["content"].startswith("<")
            or not token["content"].isascii()
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that always start a token, as no whitespace or added token follows."""
    is_word_start = data == 0x20
    is_word_start[:-1] &= _IS_NON_SPACE_START_BYTE.take(data[1:]) & (
        data[1:] != ord("<")
    )
    return is_word_start


class _SequenceBuffer:
    """Append-only buffer of numeric sequences. Index 0 holds an empty sequence."""

    def __init__(self, type_code: str) -> None:
        self._data = array(type_code)
        self._offsets = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return sum(
            len(buffer) * buffer.itemsize for buffer in (self._data, self._offsets)
        )

    def add(self, sequences: Flat) -> np.ndarray:
        """Append sequences and return their indices."""
        first_index = len(self._offsets) - 1
        self._offsets.frombytes((len(self._data) + sequences.offsets[1:]).tobytes())
        self._data.frombytes(sequences.data.tobytes())
        return np.arange(first_index, len(self._offsets) - 1)

    def take(self, indices: np.ndarray) -> Flat:
        return Flat(np.asarray(self._data), np.asarray(self._offsets)).take(indices)


class BatchEncoder:
    """Encodes successive batches, producing the same ids as encoding each text as a whole."""

    def __init__(self, definition: str, by_words: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = by_words
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> Flat:
        """Return the token ids of each text. Null yields an empty sequence."""
        if not self._by_words:
            return self._encode_whole(texts.fill_null(""))
        data, offsets = arrays.flatten(texts)
        is_boundary = np.append(_word_start_mask(data), True)
        is_boundary[offsets[1:] - 1] = False
        after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        next_bytes = data[1:]
        is_boundary[1:-1] |= after_letter & (
            (next_bytes == ord(",")) | (next_bytes == ord(".")) | (next_bytes == 0x0A)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = Flat(data, word_offsets).to_binary().dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return Flat(ids.data, ids.offsets[np.searchsorted(word_offsets, offsets)])

    def _forget(self) -> None:
        self._words, self._ids = _SequenceBuffer("B"), _SequenceBuffer("I")
        self._places = np.zeros(2**_SLOT_BITS, np.int32)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache the distinct words not yet cached, and return every word's cache index.

        A slot points to the last word that hashed to it, so a word evicted by a collision is a miss.
        """
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, offsets = flat_words = arrays.flatten(words)
        slots = arrays.make_substring_hasher(data)(
            offsets[:-1], offsets[1:]
        ) >> np.uint64(64 - _SLOT_BITS)
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices).to_binary(), words)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))

        new_words = flat_words.take(misses)
        self._ids.add(self._encode_words(new_words))
        cache_indices[misses] = self._places[slots[misses]] = self._words.add(new_words)
        return cache_indices

    def _encode_words(self, words: Flat) -> Flat:
        # Encoding many short strings is slow, so concatenate words that always start a new token.
        data, offsets = words
        joins_previous = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        joins_previous[::_WORDS_PER_STRING] = False
        strings = (
            Flat(data, offsets[np.append(~joins_previous, True)])
            .to_binary()
            .cast(pa.string())
        )
        ids = self._encode_whole(strings).data
        return Flat(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _encode_whole(self, texts: pa.Array) -> Flat:
        chunks, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            ids = []
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
            chunks.append(np.array(ids, np.uint32))
        return Flat(
            np.concatenate(chunks),
            arrays.lengths_to_offsets(np.array(lengths, np.int64)),
        )
