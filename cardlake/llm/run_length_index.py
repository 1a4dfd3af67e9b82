"""Find and remove long repeated substrings with run-length compressed Burrows-Wheeler indexes.

Candidate segments are partitioned by ``home``, the first document that shares their anchors, so equal strings are
co-located in one task. Each task indexes its segments and marks the positions whose match length reaches the window.

Segments are deduplicated before indexing, and a group that is still too large for one index is split into parts. For a
window with no match in its own part, a fingerprint lookup finds a segment of another part that may contain it (a
witness). The witnesses are indexed, and the window's segment is streamed against that index. Fingerprints therefore
only generate candidates; every match is verified against the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm import arrays, segments
from cardlake.llm.frames import deduplicate_by_id, map_groups
from cardlake.llm.run_length_bwt import RunLengthIndex
from cardlake.llm.segments import merge_spans, remove_byte_ranges
from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables

WINDOW_BYTES = 400
WINDOW_WORDS = 50
INDEX_BYTES = 2**19
_INDEXES_PER_TASK = 8
_BUCKETS_PER_PART = 32
# A window's fingerprint, its segment key (doc_id, start), and whether it is unmatched within its own part (lone).
_FINGERPRINT_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("lone", "?"),
    ]
)
_SEGMENT_KEY = ["doc_id", "start"]
_SPAN_SCHEMA = "doc_id long, start long, end long"


class _Alphabet(NamedTuple):
    """Functions that split texts into units and encode segment contents as index symbols."""

    units: segments.UnitSplitter
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _word_ids(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.Words.split(*arrays.bytes_of(contents))
    return (
        words.strings().dictionary_encode().indices.to_numpy().astype(np.uint32),
        words.offsets,
    )


_BYTES = _Alphabet(segments.byte_units, arrays.bytes_of)
_WORDS = _Alphabet(segments.word_units, _word_ids)


def _full_match_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, statistics: np.ndarray, window: int
) -> dict:
    """Return the document spans covered by fully matched windows."""
    matched = np.flatnonzero(statistics >= window)
    rows = np.searchsorted(offsets, matched, "right") - 1
    run_starts = arrays.run_starts(matched - np.arange(len(matched)), rows)
    starts = (
        matched[run_starts]
        + (batch["start"].to_numpy() - offsets[:-1])[rows[run_starts]]
    )
    ends = starts + np.diff(run_starts, append=len(matched)) + window - 1
    return {
        "doc_id": batch["doc_id"].to_numpy()[rows[run_starts]],
        "start": starts,
        "end": ends,
    }


def _bucket_fingerprints(
    shard: pa.RecordBatch, statistics: np.ndarray, alphabet: _Alphabet, window: int
) -> dict:
    """Deduplicate and bucket the windows of one part of a group by fingerprint."""
    values, offsets, _ = alphabet.units(shard["content"])
    counts = np.diff(offsets) - window + 1
    positions = arrays.ranges(offsets[:-1], counts)
    rows = np.repeat(np.arange(len(counts)), counts)
    high, low = (
        arrays.ngram_hashes(values, window, seed)[positions] for seed in (1, 2)
    )
    order = np.lexsort((low, high))
    order = order[arrays.run_starts(high[order], low[order])]
    fields = [
        high,
        low,
        *(shard[name].to_numpy()[rows] for name in _SEGMENT_KEY),
        statistics[positions] < window,
    ]
    records = np.rec.fromarrays(fields, _FINGERPRINT_DTYPE)[order]
    buckets = (
        (high[order] >> 32) * (shard["parts"][0].as_py() * _BUCKETS_PER_PART) >> 32
    ).astype(np.int64)
    bucket_starts = arrays.run_starts(buckets)
    return {
        "group": np.full(len(bucket_starts), shard["group"][0].as_py()),
        "bucket": buckets[bucket_starts],
        "fingerprints": arrays.to_binary_array(
            records.view(np.uint8),
            np.append(bucket_starts, len(records)) * records.itemsize,
        ),
    }


def _index_shards(
    shards: Iterator[pa.RecordBatch], alphabet: _Alphabet, window: int
) -> Iterator[dict]:
    """Yield the repeated spans within each shard, plus its window fingerprints if its group has multiple parts."""
    for shard in shards:
        data, offsets = alphabet.symbols(shard["content"])
        statistics = RunLengthIndex.build(data, offsets).matching_statistics(
            data, offsets
        )
        spans = _full_match_spans(shard, offsets, statistics, window)
        yield spans | dict.fromkeys(
            ["group", "bucket", "fingerprints"], pa.nulls(len(spans["end"]))
        )
        if shard["parts"][0].as_py() > 1:
            fingerprints = _bucket_fingerprints(shard, statistics, alphabet, window)
            yield dict.fromkeys(
                spans, pa.nulls(len(fingerprints["group"]))
            ) | fingerprints


def _witnesses(buckets: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Pair each segment that has an unmatched window with the first other segment sharing that fingerprint."""
    for bucket in buckets:
        records = arrays.bytes_of(bucket["fingerprints"])[0].view(_FINGERPRINT_DTYPE)
        records = records[
            np.lexsort([records[name] for name in ("start", "doc_id", "low", "high")])
        ]
        run_starts = arrays.run_starts(records["high"], records["low"])
        run_lengths = np.diff(run_starts, append=len(records))
        query_rows = np.flatnonzero(
            records["lone"] & np.repeat(run_lengths > 1, run_lengths)
        )
        first_rows = np.repeat(run_starts, run_lengths)[query_rows]
        columns = [
            records[name][rows]
            for rows in (query_rows, first_rows + (first_rows == query_rows))
            for name in _SEGMENT_KEY
        ]
        pairs = np.unique(np.column_stack(columns), axis=0).T.copy()
        yield dict(
            zip([*_SEGMENT_KEY, "witness_id", "witness_start"], pairs, strict=True)
        )


def _verify_candidates(
    shards: Iterator[pa.RecordBatch], alphabet: _Alphabet, window: int
) -> Iterator[dict]:
    """Index each shard's witnesses, which must be sorted first, and stream its query segments against that index."""
    for shard in shards:
        data, offsets = alphabet.symbols(shard["content"])
        n_witnesses = shard["asks"].false_count
        witnesses = (data[: offsets[n_witnesses]], offsets[: n_witnesses + 1])
        split = offsets[n_witnesses]
        statistics = RunLengthIndex.build(*witnesses).stream(
            *witnesses, data[split:], offsets[n_witnesses:] - split, window
        )
        yield _full_match_spans(
            shard[n_witnesses:], offsets[n_witnesses:] - split, statistics, window
        )


def _find_cross_part_spans(
    fingerprints: DataFrame,
    unique_segments: DataFrame,
    alphabet: _Alphabet,
    window: int,
    index_size: int,
    work: WorkTables,
) -> DataFrame:
    """Find the spans that repeat only across the parts of a split group.

    A segment must never be queried against an index that contains it. Pairs therefore share a shard only if they have
    the same ``kind``: the lowest bit in which the two segment keys differ, and the query segment's value of that bit.
    """
    schema = "doc_id long, start long, witness_id long, witness_start long"
    is_cross_doc = F.col("doc_id") != F.col("witness_id")
    query_key = F.when(is_cross_doc, F.col("doc_id")).otherwise(F.col("start"))
    key_xor = query_key.bitwiseXOR(
        F.when(is_cross_doc, F.col("witness_id")).otherwise(F.col("witness_start"))
    )
    lowest_bit = F.instr(F.reverse(F.bin(key_xor)), "1") - 1
    pairs = map_groups(fingerprints, ["group", "bucket"], _witnesses, schema).distinct()
    pairs = work.table(
        pairs.withColumn(
            "kind",
            4 * lowest_bit
            + 2 * is_cross_doc.cast("int")
            + F.getbit(query_key, lowest_bit),
        )
    )
    pairs_per_shard = max(
        max(index_size, INDEX_BYTES) // (segments.SEGMENT_WINDOWS + window), 1
    )
    # Safe to broadcast: there are at most 256 kinds.
    shard_counts = F.broadcast(
        pairs.groupBy("kind").agg(
            F.ceil(F.count("*") / pairs_per_shard).alias("shards")
        )
    )
    shard_id = 256 * F.pmod(F.xxhash64(*pairs.columns), "shards") + F.col("kind")
    sharded_pairs = pairs.join(shard_counts, "kind").withColumn("shard", shard_id)
    queries = sharded_pairs.select("shard", *_SEGMENT_KEY, F.lit(True).alias("asks"))
    segment_keys = queries.union(
        sharded_pairs.select("shard", "witness_id", "witness_start", F.lit(False))
    ).distinct()
    n_tasks = max(
        pairs.count() // pairs_per_shard,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    with_content = lookup(
        segment_keys,
        unique_segments.select(*_SEGMENT_KEY, "content"),
        _SEGMENT_KEY,
        "inner",
    )
    return map_groups(
        with_content,
        ["shard"],
        lambda shards: _verify_candidates(shards, alphabet, window),
        _SPAN_SCHEMA,
        ["asks"],
        n_tasks,
    )


def _assign_shards(
    unique_segments: DataFrame, index_size: int, work: WorkTables
) -> tuple[DataFrame, int]:
    """Assign each segment a ``group`` and a ``part``. Small homes share a group; large ones are split into ``parts``.

    Homes whose segments all have exact duplicates are already known to repeat and are skipped. Also returns the
    estimated number of indexes.
    """
    size = F.sum(F.col("end") - F.col("start")).alias("size")
    home_stats = work.table(
        unique_segments.groupBy("home")
        .agg(size, F.min("copies").alias("fewest"))
        .where(F.col("fewest") == 1)
    )
    is_small = F.col("size") <= index_size // 4
    small_size, total_size = (
        home_stats.agg(F.sum(F.when(is_small, F.col("size"))), F.sum("size"))
        .fillna(0)
        .first()
    )
    n_shared_groups = 1 + 2 * small_size // index_size
    assignments = home_stats.select(
        "home",
        F.when(is_small, F.pmod(F.xxhash64("home"), n_shared_groups))
        .otherwise(F.xxhash64("home"))
        .alias("group"),
        F.ceil(F.col("size") / index_size).alias("parts"),
    )
    with_group = lookup(unique_segments, assignments, ["home"], "inner")
    return (
        with_group.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), "parts")),
        total_size // index_size,
    )


def _find_repeated_spans(
    docs: DataFrame, alphabet: _Alphabet, window: int, index_size: int
) -> DataFrame:
    """Return the documents that contain repeated windows, with possibly overlapping ``spans`` covering all of them."""
    with WorkTables(docs.sparkSession, "repeats") as work:
        candidates = segments.candidate_segments(
            docs.select("doc_id", "text"), alphabet.units, window, work, True
        )
        unique_segments = work.table(segments.deduplicate_segments(candidates))
        shards, n_indexes = _assign_shards(unique_segments, index_size, work)
        n_tasks = max(
            n_indexes // _INDEXES_PER_TASK,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        schema = f"{_SPAN_SCHEMA}, group long, bucket long, fingerprints binary"
        index_fn = partial(_index_shards, alphabet=alphabet, window=window)
        shard_results = work.table(
            map_groups(shards, ["group", "part"], index_fn, schema, tasks=n_tasks)
        )
        spans = shard_results.where(F.col("doc_id").isNotNull()).select(
            *_SEGMENT_KEY, "end"
        )
        duplicates = candidates.join(
            unique_segments.where(F.col("copies") == 1), _SEGMENT_KEY, "left_anti"
        )
        fingerprints = shard_results.where(F.col("group").isNotNull()).select(
            "group", "bucket", "fingerprints"
        )
        if not fingerprints.isEmpty():
            spans = spans.union(
                _find_cross_part_spans(
                    fingerprints, unique_segments, alphabet, window, index_size, work
                )
            )
        return work.result(
            segments.spans_by_document(spans.union(duplicates.select(*spans.columns)))
        )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, offsets = arrays.bytes_of(texts)
    _, starts, ends, fields = merge_spans(spans, offsets)
    return {
        "n_bytes": np.diff(offsets),
        **fields,
        "kept": remove_byte_ranges(data, offsets, starts, ends),
    }


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the ``kept`` bytes, which are binary
    because a span may end inside a character. ``index_bytes`` is the approximate maximum amount of text per index and
    does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are dropped, and duplicate ids
    are resolved to the row with the greatest text. Other columns are preserved unless they collide with an added
    column. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    schema = f"n_bytes long, n_removed long, spans {segments.SPANS_TYPE}, kept binary"
    return segments.remove_spans(
        docs,
        _find_repeated_spans(docs, _BYTES, window, index_bytes),
        _remove_byte_spans,
        schema,
    )


def count_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, index_words: int = INDEX_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``n_repeated_words`` for each document with a repeated sequence of ``window`` words.

    The index is built over whole words, so it ignores spacing and finds passages of short words that a byte window
    would miss. Nulls and duplicate ids are handled as in :func:`remove_repeated_bytes`. Other columns are ignored.
    """

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[0], span["end"])
        return F.array(max_end, acc[1] + max_end - F.greatest(acc[0], span["start"]))

    n_covered = F.aggregate(
        F.sort_array("spans"), F.lit([0, 0]).cast("array<long>"), accumulate_coverage
    )[1]
    spans = _find_repeated_spans(
        deduplicate_by_id(docs.select("doc_id", "text")), _WORDS, window, index_words
    )
    return spans.select("doc_id", n_covered.alias("n_repeated_words"))
