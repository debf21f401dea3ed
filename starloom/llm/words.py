"""Words of Arrow text batches as numpy arrays: the shared base of the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, taken unchanged.  Only distinct words are ever
touched as strings; every occurrence is an integer code, so shingles and
windows are computed on arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters of text handled at once inside a task; bounds a worker's memory whatever the batch size.
SLICE_BYTES = 8 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_KEYS = _RANDOM.integers(1, 1 << 63, size=256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection, so distinct values stay distinct)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(count: int, base: int | np.uint64 = _STEP) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_strings(values: pa.Array, salt: int = 0) -> np.ndarray:
    """A repeatable 64-bit hash of every string of a NULL-free Arrow array."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    n = len(values)
    if n == 0:
        return np.empty(0, np.uint64)
    large = pa.types.is_large_string(values.type)
    offsets = np.frombuffer(values.buffers()[1], np.int64 if large else np.int32)[values.offset:values.offset + n + 1]
    lengths = np.diff(offsets).astype(np.int64)
    sums = np.zeros(n, np.uint64)
    if offsets[-1] > offsets[0]:
        data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        filled = np.flatnonzero(lengths)
        starts = (offsets[:-1] - offsets[0])[filled]
        place = np.arange(len(data), dtype=np.int64) - np.repeat(starts, lengths[filled])
        terms = _BYTE_KEYS[data]
        terms *= powers(int(lengths.max()))[place]
        sums[filled] = np.add.reduceat(terms, starts)
    return mix(sums + lengths.astype(np.uint64) * _STEP + np.uint64(salt))


@dataclass
class Words:
    """Words of several texts: text ``i`` has the occurrences ``codes[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """For every occurrence, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """For every occurrence, the hash of its word."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a NULL text has none."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    if isinstance(pieces, pa.ChunkedArray):
        pieces = pieces.combine_chunks()
    flat = pieces.flatten()
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    filled = pc.not_equal(flat, "")
    if pc.all(filled).as_py() is False:
        kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        offsets = kept[offsets]
        flat = flat.filter(filled)
    encoded = flat.dictionary_encode()
    return Words(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [batch.num_rows]])
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(int(start), int(end - start))


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words inside a text.

    Returns the hashes and, for each, the position of its first word in
    ``hashes``; a text of fewer words has no window.
    """
    last = len(hashes) - size + 1
    if last <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(last, np.uint64)
    for step in range(size):
        total *= _STEP
        total += hashes[step:step + last]
    inside = np.ones(last, bool)
    ends = offsets[1:-1]
    for back in range(1, size):
        at = ends - back
        inside[at[(at >= 0) & (at < last)]] = False
    starts = np.flatnonzero(inside)
    return mix(total[starts]), starts


def whole_groups(batches, keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys``, in tables that never split a group, with the first row of every group.

    The last group of a batch is held back until its remaining rows have come,
    so memory holds one batch and one group.  The table ends with its last
    row number, so that consecutive bounds enclose a group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts = _group_starts(batch, keys)
        if held and all(held[-1].column(k)[held[-1].num_rows - 1] == batch.column(k)[0] for k in keys):
            if len(starts) == 1:
                held.append(batch)
                continue
            cut = int(starts[1])
            held.append(batch.slice(0, cut))
            batch, starts = batch.slice(cut), starts[1:] - cut
        if held:
            yield _bounded(held, keys)
        last = int(starts[-1])
        if last:
            yield _bounded([batch.slice(0, last)], keys)
        held = [batch.slice(last)]
    if held:
        yield _bounded(held, keys)


def _group_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(rows.num_rows, bool)
    changed[0] = True
    for key in keys:
        values = rows.column(key).to_numpy() if isinstance(rows, pa.Table) else rows.column(key).to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def _bounded(pieces: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(pieces).combine_chunks()
    return table, np.append(_group_starts(table, keys), table.num_rows)


def list_values(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and flattened values of a list column without NULL lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], column.flatten().to_numpy(zero_copy_only=False)


def list_column(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
