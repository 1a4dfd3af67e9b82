"""NumPy helpers for the work inside tasks.

A batch of variable-length values is one flat array and its ``offsets``: value i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of every range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each flat element, the number of the value that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from the element before."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal ranges that cover the same numbers, in order. Ranges that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array, with nulls as empty values."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The values as an Arrow array of their raw bytes."""
    byte_offsets = (offsets * flat.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`binary_array`."""
    data, offsets = bytes_of(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def concat_list_groups(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each group of consecutive lists that ``offsets`` marks."""
    inner = lists.offsets.to_numpy()
    return list_array(lists.flatten(), inner[offsets] - inner[0])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_struct_lists(lists: pa.Array, *names: str) -> tuple[np.ndarray, ...]:
    """The offsets of an array of lists of structs, and the named fields flat. A null list is empty."""
    items = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return offsets, *(items.field(name).to_numpy() for name in names)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose element i is the little-endian number in bytes i to i + 7, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(hashes: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers after which every bit depends on all others."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def ngram_hashes(values: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values. Each step joins two grams, which doubles their length."""
    multipliers = iter(mix64(np.arange(1, 65, dtype=np.uint64) + 64 * seed) | 3)
    hashes, length = values.astype(np.uint64), 1
    while length < size:
        step = min(length, size - length)
        hashes = hashes[:-step] * next(multipliers) + hashes[step:]
        hashes ^= hashes >> 29
        length += step
    return hashes * GOLDEN_RATIO_64


class Words(NamedTuple):
    """The words of a batch of texts: where each lies in ``data``, and which belong to each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
        inside = (data != 32) & (data - np.uint8(9) > 4)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[offsets] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(inside & ~continues[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def strings(self) -> pa.Array:
        inside = (self.data != 32) & (self.data - np.uint8(9) > 4)
        return to_binary_array(
            self.data[inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of its mixed eight-byte blocks."""
        blocks = lengths_to_offsets((self.ends - self.starts + 7) // 8)
        word = parent_indices(blocks)
        at = self.starts[word] + 8 * (np.arange(len(word)) - blocks[word])
        remaining = (self.ends[word] - at).astype(np.uint64)
        content = sliding_uint64_view(self.data)[at] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix64(content + remaining * GOLDEN_RATIO_64), blocks[:-1]
        )


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes with one link per node: each node, and the smallest that it can reach."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(index, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, higher := root[root]):
            root = higher
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]
