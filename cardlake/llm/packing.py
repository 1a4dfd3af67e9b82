"""Best-fit decreasing packing of documents into training sequences. Only documents longer than a sequence are split.

Pieces of equal length are interchangeable, so a global best-fit decreasing pass needs only the piece count per length.
It fills ranges of sequences with equal remaining capacity in bulk and yields a plan whose size depends only on the
capacity. Spark then ranks the pieces within each length and maps each rank to a slot.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.bpe import map_text_chunks, encode_batch
from cardlake.llm.frames import deduplicate_by_id
from cardlake.llm.vocabulary import Vocabulary
from cardlake.session import create_local_df
from cardlake.storage import WorkTables

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
PIECES_PER_SHARD = 2000


class SlotRange(NamedTuple):
    """Slots for ``count`` pieces, ``each`` per sequence, starting at ``first_sequence`` and ``first_offset``."""

    count: int
    first_sequence: int
    each: int
    first_offset: int


class BestFitPacker:
    """Tracks open sequences by remaining capacity, with a segment tree to look up the available capacities."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._offered = [False] * (2 * self._leaves)
        self._sequences: list[list[range]] = [[] for _ in range(self._leaves)]

    def _tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity of at least ``length``, or None if there is none."""
        node = self._leaves + length
        while not self._offered[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._offered[2 * node])
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        available = bool(self._sequences[remaining])
        while node and self._offered[node] != available:
            self._offered[node] = available
            node, available = node // 2, available or self._offered[node ^ 1]

    def _offer(self, remaining: int, sequence_ids: range) -> None:
        if remaining and sequence_ids:
            self._sequences[remaining].append(sequence_ids)
        self._refresh(remaining)

    def place_all(self, length: int, count: int) -> Iterator[SlotRange]:
        """Assign each of ``count`` pieces to the fullest sequence it fits in, opening new sequences as needed.

        A sequence that receives a piece is also the best fit for the next one, so it is filled before another is used.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {self.capacity}."
            )
        while count:
            remaining = self._tightest(length) or self.capacity
            per_sequence = min(remaining // length, count)
            if remaining == self.capacity:
                used_ids = range(self.opened, self.opened + count // per_sequence)
                self.opened = used_ids.stop
            else:
                candidate_ids = self._sequences[remaining].pop()
                used_ids = candidate_ids[: count // per_sequence]
                self._offer(remaining, candidate_ids[len(used_ids) :])
            self._offer(remaining - per_sequence * length, used_ids)
            count -= per_sequence * len(used_ids)
            yield SlotRange(
                per_sequence * len(used_ids),
                used_ids.start,
                per_sequence,
                self.capacity - remaining,
            )

    def place(self, length: int) -> tuple[int, int]:
        """Place one piece and return its sequence id and offset."""
        (slot_range,) = self.place_all(length, 1)
        return slot_range.first_sequence, slot_range.first_offset


def plan_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield plan rows: a piece length, the first rank covered within that length, and the :class:`SlotRange` fields.

    Each length splits at most two sequence ranges, and a range that takes every piece that fits loses over half its
    remaining capacity. The plan therefore has ``O(capacity * log2(capacity))`` rows, regardless of the piece count.
    """
    packer = BestFitPacker(capacity)
    for length in sorted(length_counts, reverse=True):
        rank = 0
        for slot_range in packer.place_all(length, length_counts[length]):
            yield length, rank, *slot_range
            rank += slot_range.count


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A null or blank text yields only ``eos_token_id``.
    Rows with a null id are dropped, duplicate ids keep the row with the greatest text, and other columns are ignored.
    Empty input gives empty output.
    """

    def tokenize_and_split(texts: pa.Array) -> dict:
        ids, offsets = encode_batch(texts, vocabulary)
        ids = np.insert(ids, offsets[1:], eos_token_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        piece_idx = arrays.ranges(np.zeros_like(piece_counts), piece_counts)
        bounds = np.append(
            np.repeat(offsets[:-1], piece_counts) + piece_idx * capacity, len(ids)
        )
        pieces = arrays.struct_array(
            piece=piece_idx,
            start=piece_idx * capacity,
            length=np.diff(bounds),
            ids=arrays.to_binary_array(ids, bounds),
        )
        return {
            "pieces": arrays.list_array(pieces, arrays.lengths_to_offsets(piece_counts))
        }

    pieces = map_text_chunks(
        lambda: tokenize_and_split,
        "pieces array<struct<piece: int, start: long, length: long, ids: binary>>",
    )
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(pieces["pieces"])
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to each piece, matching a global best-fit decreasing pass.

    Pieces of the same length are ranked by ``doc_id`` and ``piece`` in shards of about ``pieces_per_shard``, so the
    result is deterministic. Raises ``ValueError`` if a length is null or exceeds ``capacity``. Other columns pass
    through unless they share a name with an added column. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    with WorkTables(spark, "packing") as work:
        staged_df = work.result(
            pieces.select(
                F.coalesce("length", F.lit(0)).alias("length"),
                F.struct("*").alias("row"),
            )
        )
    length_counts = dict(
        staged_df.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    schema = ", ".join(
        f"{name} long" for name in ("planned", "first_rank", *SlotRange._fields)
    )
    plan_df = F.broadcast(
        create_local_df(spark, list(plan_slots(length_counts, capacity)), schema)
    )

    shard_counts = [
        (length, -(-count // pieces_per_shard))
        for length, count in length_counts.items()
    ]
    sharded_df = staged_df.join(
        F.broadcast(create_local_df(spark, shard_counts, "length long, shards long")),
        "length",
    )
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "shards")
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("before"))
    )
    rank_in_shard = (
        F.row_number().over(
            Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked_df = sharded_df.join(
        offsets_df.hint("shuffle_hash"), ["length", "shard"]
    ).withColumn("rank", F.col("before") + rank_in_shard)

    slot = F.col("rank") - F.col("first_rank")
    assigned_df = ranked_df.join(
        plan_df,
        (F.col("length") == F.col("planned")) & (slot >= 0) & (slot < F.col("count")),
    )
    sequence_id = F.col("first_sequence") + F.call_function("div", slot, F.col("each"))
    offset = F.col("first_offset") + slot % F.col("each") * F.col("length")
    return assigned_df.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )
