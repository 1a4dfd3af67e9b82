"""Compact document fingerprints for estimating the Jaccard similarity of word shingles.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once: the high bits select a bin, and every bin
keeps its minimum. An empty bin copies the first non-empty bin in its own probe sequence, which is the optimal
densification of Shrivastava (2017). Only the lowest bits of each bin are stored (Li and König, 2010); the similarity
estimate corrects for the chance collisions that this introduces.

Fingerprinting takes one pass with no shuffle, and comparison uses a few native bitwise operations. Minima are
mergeable, so very long texts are processed incrementally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.arrays import GOLDEN_RATIO_64, Words
from cardlake.llm.frames import map_chunks, with_struct_fields
from cardlake.llm.long_texts import TextParts

STEP_BYTES = 2**20
_WORD_BITS = 64
_EMPTY_SENTINEL = np.uint64(2**64 - 1)


def _word_hashes(texts: pa.Array, step_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word, followed by one padding element, and the per-text offsets."""
    parts = TextParts.cut(texts, step_bytes, rb"\s")
    hashes = []
    counts = []
    for data, offsets in parts.steps():
        words = Words.split(
            data | (data - np.uint8(ord("A")) < 26) * np.uint8(32), offsets
        )
        hashes.append(words.hashes())
        counts.append(np.diff(words.offsets))
    return (
        np.concatenate([*hashes, np.zeros(1, np.uint64)]),
        arrays.lengths_to_offsets(np.concatenate(counts))[parts.firsts],
    )


@dataclass(frozen=True)
class Fingerprinter:
    """b-bit MinHash fingerprinter. The defaults give 128-byte fingerprints and a standard error of at most 0.04."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                "A bin keeps 1, 2, 4, 8 or 16 bits, and the bins must fill whole 64-bit words."
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")

    def shingles(
        self, texts: pa.Array, step_bytes: int = STEP_BYTES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a 64-bit hash of every shingle, including duplicates. Each text has at least one shingle.

        Hashes are yielded in chunks of bounded size, each with the offsets of every text's shingles within the chunk.
        """
        hashes, offsets = _word_hashes(texts, step_bytes)
        lengths = np.diff(offsets)
        chunk_size = max(step_bytes // 8, 1)
        shingle_offsets = arrays.lengths_to_offsets(
            np.maximum(lengths - self.shingle_words + 1, 1)
        )
        for start in range(0, shingle_offsets[-1], chunk_size):
            chunk_offsets = shingle_offsets.clip(start, start + chunk_size)
            first_words = arrays.ranges(
                (offsets + chunk_offsets - shingle_offsets)[:-1], np.diff(chunk_offsets)
            )
            shingles = np.full(len(first_words), self.seed + 1, np.uint64)
            word_counts = np.repeat(lengths, np.diff(chunk_offsets))
            for i in range(self.shingle_words):
                shingles = shingles * GOLDEN_RATIO_64 + hashes.take(
                    first_words + i, mode="clip"
                ) * (i < word_counts)
            yield arrays.mix64(shingles), chunk_offsets - start

    def bin_minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum hash for each text and bin."""
        bins = ((shingles >> 32) * self.bins >> 32).astype(np.int64)
        minima = np.full((len(offsets) - 1) * self.bins, _EMPTY_SENTINEL)
        np.minimum.at(
            minima, arrays.parent_indices(offsets) * self.bins + bins, shingles >> 1
        )
        return minima.reshape(-1, self.bins)

    def probe_order(self) -> np.ndarray:
        """Return the bin to probe for each (attempt, bin). Each sequence is shared by all texts and covers every bin."""
        pairs = np.arange(self.bins**2, dtype=np.uint64) + np.uint64(
            self.seed * self.bins**2
        )
        return np.argsort(
            arrays.mix64(pairs * GOLDEN_RATIO_64).reshape(self.bins, self.bins), axis=0
        )

    def densify(self, minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
        dense = minima.copy()
        text_indices, bin_indices = np.nonzero(minima == _EMPTY_SENTINEL)
        for probe in probes:
            if not len(text_indices):
                break
            candidates = minima[text_indices, probe[bin_indices]]
            dense[text_indices, bin_indices] = candidates
            still_empty = candidates == _EMPTY_SENTINEL
            text_indices = text_indices[still_empty]
            bin_indices = bin_indices[still_empty]
        return dense

    def pack(self, dense: np.ndarray) -> np.ndarray:
        """Pack the low bits of all bins into 64-bit words.

        Each minimum is first mixed with its bin index. A short text fills all its bins from a few values, so chance
        collisions with another text would otherwise be correlated across bins.
        """
        low_bits = arrays.mix64(
            dense + np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO_64
        ) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        ).view(np.int64)

    def kernel(self, step_bytes: int = STEP_BYTES):
        """Return a function that fingerprints an Arrow array of texts. Results do not depend on ``step_bytes``."""
        probes = self.probe_order()
        num_words = self.bins * self.bits // _WORD_BITS

        def compute_fingerprints(texts: pa.Array) -> dict:
            minima = reduce(
                np.minimum, starmap(self.bin_minima, self.shingles(texts, step_bytes))
            )
            packed = self.pack(self.densify(minima, probes))
            return {
                "fingerprint": arrays.list_array(
                    packed, np.arange(len(texts) + 1) * num_words
                )
            }

        return compute_fingerprints

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints with this config; null if either is null."""
        lowest_bits = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        mask = F.lit(int(np.uint64(lowest_bits).view(np.int64))).cast("long")

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 2**step)
                )
            return F.bit_count(diff_bits.bitwiseAND(mask))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda total, count: total + count,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(
                fingerprint, lambda word: F.lpad(F.hex(word), _WORD_BITS // 4, "0")
            ),
            "",
        )
    )


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column (an array of longs) computed from ``text_col``. Equal texts get equal fingerprints.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is treated as a single
    shingle, so null, empty and blank texts match each other and nothing else. Long texts are never truncated. Rows are
    processed independently, including duplicates and rows with a null id. Other columns pass through unless named
    ``fingerprint``. Empty input returns an empty DataFrame.
    """
    kernel_factory = (fingerprinter or Fingerprinter()).kernel
    return with_struct_fields(
        docs,
        map_chunks(
            kernel_factory, "fingerprint array<long>", F.col(text_col).cast("binary")
        ),
    )
