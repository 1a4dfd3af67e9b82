"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Each document's word shingles are MinHashed with many universal hash functions. Documents with identical shingle
   sets are represented by the one with the smallest id, so a group of exact duplicates costs the same as one document.
2. The MinHash values are split into bands. Documents that match in a band share a bucket.
3. Each bucket member is compared with the bucket's first document: by signature and, if that is close, on the full
   shingle sets. The large-star/small-star algorithm turns the resulting edges into connected components. This step is
   linear and resolves nearly all buckets.
4. In buckets that still span several components, members outside the largest component are compared with all others,
   tile by tile. Every pair of documents that shares a bucket therefore ends up connected or found to be dissimilar.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.arrays import GOLDEN_RATIO_64, Words
from cardlake.llm.frames import deduplicate_by_id, map_chunks, with_struct_fields
from cardlake.llm.stars import find_connected_components
from cardlake.llm.tiles import TilePairs, compare_in_tiles
from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables

TILE_DOCUMENTS = 1024
TILE_BYTES = 2**23
# A pair at the threshold fails the signature test only if its estimate is this many standard errors too low.
SIGNATURE_MARGIN = 5
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations.

    With the default bands, a pair with similarity 0.8 shares no bucket with a probability of about 3 in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their list offsets."""
        words = Words.split(*arrays.bytes_of(pc.ascii_lower(texts)))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.shingle_words + 1, 1), 0
        )
        starts = arrays.ranges(words.offsets[:-1], shingle_counts)
        text_length = np.repeat(word_counts, shingle_counts)
        word_hashes = words.hashes()
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            shingles = shingles * GOLDEN_RATIO_64 + word_hashes.take(
                starts + i, mode="clip"
            ) * (i < text_length)
        shingles = arrays.mix64(shingles)
        offsets = arrays.lengths_to_offsets(shingle_counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            shingles[start:end].sort()
        distinct = arrays.run_starts(shingles, arrays.parent_indices(offsets))
        return shingles[distinct], np.searchsorted(distinct, offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum of (a * x + b) mod 2**32 under every hash function. Empty sets get zeros."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.hashes), dtype=np.uint32
        )
        keys = (shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        hashed = np.empty_like(keys)
        minima = np.zeros((self.hashes, len(offsets) - 1), np.uint64)
        for row, multiplier, increment in zip(
            minima, multipliers | 1, increments, strict=True
        ):
            np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return minima.T

    def sketch(self, texts: pa.Array) -> dict:
        """Return the shingle count, shingle set digest and LSH buckets of each text."""
        shingles, offsets = self.sets(texts)
        salted = self.minima(shingles, offsets) + (
            np.arange(self.hashes, dtype=np.uint64) << 32
        )
        buckets = (
            arrays.mix64(salted).reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        digests = [
            hashlib.blake2b(s, digest_size=16).digest() if len(s) else None
            for s in shingle_sets
        ]
        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "buckets": arrays.list_array(buckets, np.arange(len(offsets)) * self.bands),
        }

    def evidence(self, texts: pa.Array) -> dict:
        """Return the features used to verify pairs: a signature of one byte per MinHash value, and the shingle set."""
        shingles, offsets = self.sets(texts)
        signatures = (
            arrays.mix64(self.minima(shingles, offsets)).astype(np.uint8).ravel()
        )
        return {
            "signature": arrays.to_binary_array(
                signatures, np.arange(len(offsets)) * self.hashes
            ),
            "shingles": arrays.to_binary_array(shingles, offsets),
        }

    def _signatures(self, values: pa.Array) -> np.ndarray:
        return arrays.bytes_of(values)[0].reshape(-1, self.hashes)

    def _close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.hashes)
        return (left == right).sum(axis=-1, dtype=np.int32) >= (
            self.threshold - SIGNATURE_MARGIN * std_error
        ) * self.hashes

    def _similar(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return ratio.denominator * overlap >= ratio.numerator * (summed_sizes - overlap)

    def verify_pairs(
        self,
        left_sets: pa.Array,
        right_sets: pa.Array,
        left_sigs: pa.Array,
        right_sigs: pa.Array,
    ) -> dict:
        (left, l_offsets), (right, r_offsets) = arrays.from_binary_array(
            left_sets, np.uint64
        ), arrays.from_binary_array(right_sets, np.uint64)
        overlap = np.zeros(len(left_sets), np.int64)
        for i in np.flatnonzero(
            self._close(self._signatures(left_sigs), self._signatures(right_sigs))
        ):
            overlap[i] = len(
                np.intersect1d(
                    left[l_offsets[i] : l_offsets[i + 1]],
                    right[r_offsets[i] : r_offsets[i + 1]],
                    True,
                )
            )
        return {
            "linked": self._similar(overlap, np.diff(l_offsets) + np.diff(r_offsets))
        }

    def verify_tiles(self, pairs: TilePairs) -> Iterator[dict]:
        """For each tile pair, yield the minimal set of edges that connects components with similar documents."""
        for left, right, _ in pairs:
            left_components = left["component"].to_numpy()
            right_components = right["component"].to_numpy()
            right_sigs = self._signatures(right["signature"])
            is_candidate = np.stack(
                [
                    self._close(sig, right_sigs)
                    for sig in self._signatures(left["signature"])
                ]
            )
            is_candidate &= left_components[:, None] != right_components
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            if len(rows):
                overlap, sizes = _compute_intersections(
                    left["shingles"].take(rows), right["shingles"].take(columns)
                )
                i, j = np.nonzero(
                    is_candidate[np.ix_(rows, columns)] & self._similar(overlap, sizes)
                )
                high, low = arrays.spanning_edges(
                    left_components[rows[i]], right_components[columns[j]]
                )
                yield {"high": high, "low": low}


def _compute_intersections(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and summed sizes of every pair of sets, using membership matrix products."""
    sides = [arrays.from_binary_array(side, np.uint64) for side in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        block = common[start : start + _SHINGLES_PER_PRODUCT]
        matrices = []
        for shingles, offsets in sides:
            in_range = np.flatnonzero((shingles >= block[0]) & (shingles <= block[-1]))
            column = np.searchsorted(block, shingles[in_range])
            matrix = np.zeros((len(offsets) - 1, len(block)), np.float32)
            in_block = block[column] == shingles[in_range]
            matrix[
                np.searchsorted(offsets, in_range[in_block], "right") - 1,
                column[in_block],
            ] = 1
            matrices.append(matrix)
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap, np.diff(sides[0][1])[:, None] + np.diff(sides[1][1])


def _find_candidate_buckets(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``first`` (the bucket's smallest id) for buckets with several distinct sets."""
    representatives = sketches.join(
        groups.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi"
    )
    members = representatives.select(F.explode("buckets").alias("bucket"), "doc_id")
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    multi_doc_buckets = id_ranges.where(F.col("first") < F.col("last")).drop("last")
    return lookup(members, multi_doc_buckets, ["bucket"], "inner")


def _link_to_first_document(
    members: DataFrame, features: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = (
        members.where(F.col("doc_id") != F.col("first"))
        .select("doc_id", "first")
        .distinct()
    )
    first_features = features.toDF("first", "first_signature", "first_shingles")
    joined = lookup(
        pairs.join(features, "doc_id"),
        first_features,
        ["first"],
        "inner",
        sized_by=pairs,
    )
    input_cols = ("shingles", "first_shingles", "signature", "first_signature")
    verified = joined.where(
        map_chunks(lambda: minhash.verify_pairs, "linked boolean", *input_cols)[
            "linked"
        ]
    )
    return verified.select(F.col("doc_id").alias("high"), F.col("first").alias("low"))


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, flagging those outside the largest as ``probe``.

    Each bucket's first document is excluded because it has already been compared with all other members. Buckets with
    identical members are deduplicated.
    """
    assigned = members.where(F.col("doc_id") != F.col("first")).join(
        components, F.col("doc_id") == F.col("node"), "left"
    )
    assigned = assigned.select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    component_stats = assigned.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.bit_xor("members").alias("members"),
    )
    unresolved = (
        buckets.where(F.col("parts") > 1)
        .groupBy("members", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    joined = lookup(assigned, unresolved, ["bucket"], "inner", sized_by=members)
    return joined.select(
        "bucket",
        "doc_id",
        "component",
        (F.col("component") != F.col("largest")).alias("probe"),
    )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are split on ASCII whitespace and A-Z is lowercased. Documents are linked if the Jaccard similarity of their
    shingle sets reaches the threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true for the document with that id.

    A text with fewer words than a shingle is treated as a single shingle. A null or blank text has no shingles and is
    never linked. Texts are never truncated. Rows with a null id are dropped, rows that share an id are deduplicated to
    the one with the greatest text, and other columns are ignored. Empty input gives empty output.
    """
    minhash = minhash or MinHash()
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with WorkTables(docs.sparkSession, "near-duplicates") as work:
        sketch_col = map_chunks(
            lambda: minhash.sketch,
            "n_shingles long, digest binary, buckets array<long>",
            "text",
        )
        sketches = work.table(with_struct_fields(docs, sketch_col).drop("text"))
        non_empty = sketches.where(F.col("digest").isNotNull())
        groups = work.table(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("representative"))
        )
        members = work.table(_find_candidate_buckets(sketches, groups))

        candidates = docs.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        features_col = map_chunks(
            lambda: minhash.evidence, "signature binary, shingles binary", "text"
        )
        features = work.table(with_struct_fields(candidates, features_col).drop("text"))
        components = find_connected_components(
            _link_to_first_document(members, features, minhash)
        )

        unresolved = work.table(
            _find_unresolved_buckets(members, components).join(features, "doc_id")
        )
        tile_fraction = F.greatest(
            F.lit(1 / tile_documents), F.octet_length("shingles") / TILE_BYTES
        )
        new_edges = compare_in_tiles(
            [unresolved],
            "doc_id",
            tile_fraction,
            minhash.verify_tiles,
            "high long, low long",
            work,
        )
        if not new_edges.isEmpty():
            components = find_connected_components(
                components.toDF("high", "low").union(new_edges)
            )

        assigned = groups.join(
            components, F.col("representative") == F.col("node"), "left"
        )
        assigned = assigned.select(
            "digest", F.coalesce("component", "representative").alias("component")
        )
        joined = lookup(sketches.drop("buckets"), assigned, ["digest"])
        labelled = joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        return work.result(labelled).withColumn(
            "kept", F.col("doc_id") == F.col("component_id")
        )
