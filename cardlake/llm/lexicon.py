"""A minimal acyclic finite-state transducer from words to token ids, queried directly in its serialized form.

Ids are emitted on the earliest arc that determines them, and states with identical arcs are merged, so words share
both prefixes and suffixes (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers",
2001). Each state is a bitmap of its 256 possible labels, and arcs are located by popcount.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from cardlake.llm import arrays

# End-of-word label. This byte never occurs in UTF-8.
END_MARKER = 0xFF
_SECTION_DTYPES = (np.uint64, np.int32, np.int32, np.int32, np.int32)


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile ``entries`` into a transducer, serialized in the file format that :class:`Lexicon` reads."""
    states: dict[tuple, int] = {}

    def build_state(
        sorted_entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(sorted_entries, lambda entry: entry[0][depth]):
            group_entries = list(group)
            common_ids = commonprefix([ids for _, ids in group_entries])
            target = (
                -1
                if label == END_MARKER
                else build_state(group_entries, depth + 1, len(common_ids))
            )
            arcs.append((label, target, common_ids[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(
            (word + bytes([END_MARKER]), tuple(ids)) for word, ids in entries.items()
        ),
        0,
        0,
    )
    arcs = list(chain.from_iterable(states))
    has_arc = np.zeros((len(states), 256), bool)
    has_arc[
        np.repeat(np.arange(len(states)), list(map(len, states))),
        [label for label, _, _ in arcs],
    ] = True
    bitmaps = np.packbits(has_arc, bitorder="little").view(np.uint64)
    sections = (
        bitmaps,
        arrays.lengths_to_offsets(np.bitwise_count(bitmaps).astype(np.int64)),
        [target for _, target, _ in arcs],
        arrays.lengths_to_offsets(np.array([len(ids) for _, _, ids in arcs], np.int64)),
        [token for _, _, ids in arcs for token in ids],
    )
    packed = [
        np.asarray(section, dtype).tobytes()
        for section, dtype in zip(sections, _SECTION_DTYPES, strict=True)
    ]
    return np.array(list(map(len, packed)), np.int64).tobytes() + b"".join(packed)


class Lexicon:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy of its pages."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, np.uint8, "r"))
        header_size = 8 * len(_SECTION_DTYPES)
        sections = np.split(
            content[header_size:], np.cumsum(content[:header_size].view(np.int64))[:-1]
        )
        views = (
            section.view(dtype)
            for section, dtype in zip(sections, _SECTION_DTYPES, strict=True)
        )
        self._bitmaps, self._first_arcs, self._targets, output_offsets, outputs = views
        self._outputs = pa.ListArray.from_arrays(output_offsets, outputs)
        self.states = len(self._bitmaps) // 4

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the matched words and their token ids. Traversal is vectorized across words."""
        data, offsets = arrays.bytes_of(words)
        labels = np.insert(data, offsets[1:], END_MARKER)
        starts = offsets[:-1] + np.arange(len(words))
        path_arcs = np.empty(len(labels), np.int32)
        matched = np.zeros(len(words), bool)
        word_indices = np.arange(len(words))
        position = starts
        state = np.full(len(words), self.states - 1)
        while len(word_indices):
            label = labels[position]
            slot = 4 * state + (label >> 6)
            bit = np.uint64(1) << (label & 63)
            bitmap = self._bitmaps[slot]
            path_arcs[position] = arc = self._first_arcs[slot] + np.bitwise_count(
                bitmap & (bit - 1)
            )
            has_arc = (bitmap & bit) != 0
            matched[word_indices[has_arc & (label == END_MARKER)]] = True
            active = np.flatnonzero(has_arc & (label != END_MARKER))
            word_indices = word_indices[active]
            position = position[active] + 1
            state = self._targets[arc[active]]
        rows = np.flatnonzero(matched)
        path_lengths = np.diff(offsets)[rows] + 1
        outputs = self._outputs.take(
            path_arcs[arrays.ranges(starts[rows], path_lengths)]
        )
        return rows, arrays.concat_list_groups(
            outputs, arrays.lengths_to_offsets(path_lengths)
        )
