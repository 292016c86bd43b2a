"""Text tokenization from a ``tokenizers`` file, with a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from clicktide.llm.workers import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    make_text_udf,
)

TOKEN_CACHE_BYTES = 40 << 20
_CHUNK_BYTES = 6 << 20
_WORDS_PER_CALL = 256


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across a space that follows a visible character, so texts are split into
    words at those spaces and each word's ids are cached. Any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = _token_id_dtype(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts`` into a flat array of token ids, plus each text's offset and the end offset."""
        if not self._by_word:
            ids = [self._encode_whole(text) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        content, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = _word_boundary_mask(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        ids, offsets = to_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            ids.view(self.id_type),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize,
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct ``words``. Cache misses are encoded, and cached unless the cache is full."""
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        ] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._word_ids, self._encode_words(words.take(misses))])
        if self._words.nbytes + self._word_ids.nbytes < TOKEN_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids per word using token byte lengths.

        Words are concatenated only where this preserves the word boundary.
        """
        content, offsets = to_bytes_and_offsets(words)
        is_batch_start = ~_word_boundary_mask(content)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = (
            to_binary_array(content, offsets[is_batch_start])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.concatenate(
            [np.empty(0, self.id_type), *map(self._encode_whole, batches)]
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    return np.dtype("<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4")


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Mark spaces that follow visible ASCII or U+00C0 to U+07FF, with one entry per byte plus one for the end."""
    is_boundary = np.zeros(len(content) + 1, np.bool_)
    is_boundary[1:-1] = (content[:-1] > 0x20) & (content[:-1] < 0x7F)
    is_boundary[2:-1] |= (content[:-2] >= 0xC3) & (content[:-2] < 0xE0)
    is_boundary[:-1] &= content == 0x20
    return is_boundary


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    incompatible_tokens = [
        token
        for token in definition["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or " " in token["content"]
        or not token["content"].isascii()
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or incompatible_tokens
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def make_tokenizer_udf(
    tokenizer_file: str, eos_token_id: int
) -> tuple[Callable[[Column | str], Column], np.dtype]:
    """Return a UDF that encodes text as binary token ids followed by ``eos_token_id``, and the dtype of those ids.

    The tokenizer file is read only on the driver. Null texts are treated as empty.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = _get_encoder(definition).encode(texts)
        return to_binary_array(
            np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(len(offsets))
        )

    return make_text_udf(lambda: encode, "binary", _CHUNK_BYTES), _token_id_dtype(
        Tokenizer.from_str(definition)
    )
