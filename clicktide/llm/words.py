"""Vectorised word tokenisation and 64-bit hashing for chunks of texts, without creating a Python object per word."""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktide.llm.workers import to_bytes_and_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_DEFAULT_TABLE_BITS = 21
_IS_WORD_BYTE = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_case_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as one UTF-8 buffer with a space after each text, along with their offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return to_bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
    )


class Words:
    """Lowercased word tokens of non-null texts, split on non-alphanumeric ASCII characters.

    ``starts`` and ``lengths`` give each word's byte span. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._stream, self.text_starts = lower_case_stream(texts)
        word_mask = np.frombuffer(
            b"\0" + self._stream.tobytes().translate(_IS_WORD_BYTE), np.bool_
        )
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._table_bits = max(len(self._stream).bit_length(), _DEFAULT_TABLE_BITS)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.lengths)

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a position-independent polynomial hash of each byte span."""
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), self._table_bits)
        return mix64(
            (self._prefix_sums[starts + lengths] - self._prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _prefix_sums(self) -> np.ndarray:
        size = len(self._stream)
        sums = np.zeros(size + 1, np.uint64)
        np.multiply(
            self._stream, _powers(_HASH_BASE, self._table_bits)[:size], out=sums[1:]
        )
        return np.cumsum(sums, out=sums)


@lru_cache(maxsize=2)
def _powers(base: int, log_count: int) -> np.ndarray:
    powers = np.full(1 << log_count, base, np.uint64)
    return np.cumprod(powers, out=powers)
