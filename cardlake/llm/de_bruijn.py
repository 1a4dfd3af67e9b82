"""Substring deduplication on a compacted de Bruijn graph of words.

Every k-mer of words is an edge from its first k - 1 words to its last k - 1. Only repeated edges matter, so the graph
is built from the distinct segments that could contain one. An edge is merged with its successor if neither branches,
which compacts the repeated edges into paths. Wherever the first edge of a path occurs, the whole path does, so only
first edges are looked up in the corpus. Edges are 64-bit hashes and can collide, so the words at each occurrence are
read back and compared before anything is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm import arrays, segments
from cardlake.llm.arrays import Words
from cardlake.llm.frames import (
    evaluate_once,
    deduplicate_by_id,
    map_chunks,
    with_struct_fields,
)
from cardlake.llm.segments import merge_spans, remove_byte_ranges
from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables

WINDOW_WORDS = 20


def _edges_of(contents: pa.Array, k: int) -> dict:
    words = Words.split(*arrays.bytes_of(contents))
    counts = np.diff(words.offsets) - k + 1
    edges = arrays.ngram_hashes(words.hashes(), k).view(np.int64)[
        arrays.ranges(words.offsets[:-1], counts)
    ]
    return {"edges": arrays.list_array(edges, arrays.lengths_to_offsets(counts))}


def edge_occurrences(segment_edges: DataFrame) -> DataFrame:
    """Explode segments into one row per ``edge``, with its location and ``successor`` (null at the segment's end)."""
    pairs = F.arrays_zip(
        "edges", F.slice("edges", 2, F.size("edges")).alias("successors")
    )
    exploded = segment_edges.select(
        "doc_id", "start", F.posexplode(pairs).alias("step", "pair")
    )
    edge = F.col("pair.edges").alias("edge")
    successor = F.col("pair.successors").alias("successor")
    return exploded.select(edge, successor, "doc_id", "start", "step")


def repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return edges with multiple ``occurrences``, with the ``source`` document and ``position`` of the first.

    ``successor`` is the edge that follows every occurrence, or null if there is no such edge.
    """
    location = F.struct(
        F.col("doc_id").alias("source"),
        (F.col("start") + F.col("step")).alias("position"),
    )
    edges = occurrences.groupBy("edge").agg(
        F.count("*").alias("occurrences"),
        F.count("successor").alias("followed"),
        F.min("successor").alias("successor"),
        F.max("successor").alias("other_successor"),
        F.min(location).alias("at"),
    )
    is_nonbranching = (F.col("followed") == F.col("occurrences")) & (
        F.col("successor") == F.col("other_successor")
    )
    successor = F.when(is_nonbranching, F.col("successor")).alias("successor")
    return edges.where(F.col("occurrences") > 1).select(
        "edge", "occurrences", successor, "at.*"
    )


def compact(edges: DataFrame) -> DataFrame:
    """Compact edges into maximal nonbranching paths, returning each path's first ``edge`` and ``length`` in edges.

    A path continues if its successor occurs only directly after it. The edges of a path are then consecutive in their
    source document, so they can be ordered by position without pointer chasing.
    """
    # Branching edges use their own hash and a zero count as the join key, which avoids skew and never matches.
    keyed_edges = edges.withColumns(
        {
            "next": F.coalesce("successor", "edge"),
            "next_occurrences": F.when(
                F.col("successor").isNotNull(), F.col("occurrences")
            ).otherwise(0),
        }
    )
    successors = edges.select(
        F.col("edge").alias("next"), F.col("occurrences").alias("next_occurrences")
    )
    joined = keyed_edges.join(
        successors.withColumn("goes_on", F.lit(True)),
        ["next", "next_occurrences"],
        "left",
    )
    preceding_edges = (
        Window.partitionBy("source")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_path_ids = joined.withColumn(
        "path", F.count_if(F.col("goes_on").isNull()).over(preceding_edges)
    )
    paths = with_path_ids.groupBy("source", "path").agg(
        F.min_by("edge", "position"), F.count("*")
    )
    return paths.drop("source", "path").toDF("edge", "length")


def _verified_occurrences(
    segment_edges: DataFrame, paths: DataFrame, k: int
) -> DataFrame:
    """Return the word span of each path occurrence, with a digest of the actual words to detect hash collisions."""
    matches = lookup(
        edge_occurrences(segment_edges).drop("successor"),
        paths.hint("shuffle_hash"),
        ["edge"],
        "inner",
    )
    match_list = F.collect_list(
        F.struct("edge", "step", (F.col("length") + (k - 1)).alias("words"))
    ).alias("visits")
    matched_segments = segment_edges.join(
        matches.groupBy("doc_id", "start").agg(match_list), ["doc_id", "start"]
    )

    def build_span(words, match):
        digest = F.unhex(
            F.md5(
                F.array_join(
                    F.slice(words, match["step"] + 1, match["words"].cast("int")), " "
                )
            )
        )
        start = F.col("start") + match["step"]
        return F.struct(match["edge"], digest, start, start + match["words"])

    words = F.split(F.col("content").cast("string"), " ")
    spans = evaluate_once(
        words,
        lambda word_array: F.transform(
            "visits", lambda match: build_span(word_array, match)
        ),
    )
    return matched_segments.select("doc_id", F.inline(spans)).toDF(
        "doc_id", "edge", "digest", "start", "end"
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, offsets = arrays.bytes_of(texts)
    words = Words.split(data, offsets)
    text_index, start, end, fields = merge_spans(spans, words.offsets)
    # Remove each span's trailing whitespace, and also its leading whitespace if the span ends the text.
    is_last = end == words.offsets[text_index + 1]
    is_first = start == words.offsets[text_index]
    prev_word_end = np.where(is_first, offsets[text_index], words.ends[start - 1])
    byte_starts = np.where(is_last, prev_word_end, words.starts[start])
    byte_ends = np.where(
        is_last, offsets[text_index + 1], words.starts.take(end, mode="clip")
    )
    kept_text = remove_byte_ranges(data, offsets, byte_starts, byte_ends)
    return {
        "n_words": np.diff(words.offsets),
        **fields,
        "kept_text": kept_text.view(pa.string()),
    }


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a smaller offset in the same document, based on the original
    input. Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``n_removed``, the
    removed ``spans`` as word offsets, and ``kept_text``, which preserves the remaining whitespace.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, and rows with
    the same id are deduplicated by keeping the greatest text. Other columns pass through unless an output column has
    the same name. Empty input returns an empty DataFrame.
    """
    docs = deduplicate_by_id(docs)
    with WorkTables(docs.sparkSession, "repeated-passages") as work:
        candidates = segments.candidate_segments(
            docs.select("doc_id", "text"), segments.word_units, window, work
        )
        edges = map_chunks(
            lambda: lambda contents: _edges_of(contents, window),
            "edges array<long>",
            "content",
        )
        segment_edges = work.table(
            with_struct_fields(segments.deduplicate_segments(candidates), edges)
        )
        paths = work.table(
            compact(work.table(repeated_edges(edge_occurrences(segment_edges))))
        )
        occurrences = work.table(_verified_occurrences(segment_edges, paths, window))

        first_occurrences = occurrences.groupBy("edge", "digest").agg(
            F.min(F.struct("doc_id", "start")).alias("first")
        )
        repeats = occurrences.join(
            first_occurrences.select("first.*"), ["doc_id", "start"], "left_anti"
        )
        duplicate_segments = candidates.join(
            segment_edges, ["doc_id", "start"], "left_anti"
        )
        spans = repeats.select("doc_id", "start", "end").union(
            duplicate_segments.select("doc_id", "start", "end")
        )
        spans = work.result(segments.spans_by_document(spans))
    schema = (
        f"n_words long, n_removed long, spans {segments.SPANS_TYPE}, kept_text string"
    )
    return segments.remove_spans(docs, spans, _remove_word_spans, schema)
