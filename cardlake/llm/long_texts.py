"""Split texts into parts that can be processed in batches of bounded size, however long an individual text is.

Vectorized code uses many times its input size in memory, so one very long text would otherwise cause a memory spike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardlake.llm import arrays


class TextParts(NamedTuple):
    """Texts split into parts. ``bounds`` holds the parts' offsets in ``data``; text i starts at part ``firsts[i]``."""

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    size: int

    @classmethod
    def cut(cls, texts: pa.Array, size: int, delimiter: bytes) -> TextParts:
        """Split texts into parts of roughly ``size`` bytes.

        A part ends after the first match of the ``delimiter`` regex past ``size`` bytes, or at the end of its text.
        """
        (data, offsets), pattern, splits = (
            arrays.bytes_of(texts),
            re.compile(delimiter),
            [],
        )
        for text_index in np.flatnonzero(np.diff(offsets) > size):
            start, end = offsets[text_index : text_index + 2].tolist()
            while (
                start + size < end
                and (match := pattern.search(data, start + size, end))
                and match.end() < end
            ):
                splits.append(start := match.end())
        bounds = np.insert(offsets, np.searchsorted(offsets, splits), splits)
        return cls(
            data,
            bounds,
            np.arange(len(offsets)) + np.searchsorted(splits, offsets),
            size,
        )

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bytes and offsets of the parts in batches of about ``size`` bytes."""
        batch_starts = arrays.run_starts(self.bounds[:-1] // self.size).tolist()
        for start, end in pairwise([*batch_starts, len(self.bounds) - 1]):
            bounds = self.bounds[start : end + 1]
            yield self.data[bounds[0] : bounds[-1]], bounds - bounds[0]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the per-part ``values``, restarting at each text."""
        prefix_sums = arrays.lengths_to_offsets(values)
        return prefix_sums[:-1] - np.repeat(
            prefix_sums[self.firsts[:-1]], np.diff(self.firsts)
        )
