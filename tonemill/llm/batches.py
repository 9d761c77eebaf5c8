"""Executor-side helpers that convert Arrow text batches to NumPy arrays of word and shingle hashes.

Words and word sequences are identified by 64-bit hashes throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use a few dozen bytes per byte of text, so batches are split to this size.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, sized by ``text``, and return its output columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _iter_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_bounds(mask)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        values = (
            to_signed(self.values) if self.values.dtype == np.uint64 else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. ``starts`` and ``ends`` are word byte offsets into ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Each text in ``data`` is terminated by a newline."""
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        text_bounds = sizes_to_bounds(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, text_bounds[-1])
        starts, ends = find_word_boundaries(data)
        hashes = RaggedArray(
            hash_ranges(data, starts, ends), np.searchsorted(starts, text_bounds)
        )
        return cls(data, text_bounds, starts, ends, hashes)


def find_word_boundaries(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in bytes or code points, which must end in whitespace."""
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def to_signed(hashes: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned hashes as signed 64-bit integers to match Spark's ``bigint``."""
    return hashes.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte blocks. Ranges must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_blocks = (ends - starts + 7) // 8
    offsets = np.repeat(starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
    remaining = (np.repeat(ends, n_blocks) - offsets).astype(np.uint64)
    blocks = uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8))
    return mix64(
        np.add.reduceat(
            combine_hashes(remaining, blocks), sizes_to_bounds(n_blocks)[:-1]
        )
    )


def hash_windows(items: RaggedArray, width: int) -> RaggedArray:
    """Hash every sliding window of ``width`` items in each list, preserving order."""
    hashes, current_width = items.values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    counts = np.maximum(items.sizes - width + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(items.bounds[:-1], counts)], sizes_to_bounds(counts)
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's lowercased ``width``-word shingles.

    A text with fewer than ``width`` words is padded to one shingle. A text with no words has none.
    """
    words = TokenizedTexts.of(texts).hashes
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    shingles = hash_windows(
        RaggedArray(padded, sizes_to_bounds(words.sizes + pad_sizes)), width
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.bounds] = True
    return shingles.where(is_first_occurrence[:-1])


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of ``values`` in ``sorted_values``, which must be non-empty and ascending."""
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
