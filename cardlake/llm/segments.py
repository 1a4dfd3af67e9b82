"""Filter a corpus to the candidate segments that may contain a repeated window, and remove spans from documents.

Every window has an anchor (minimizer): its n-gram with the smallest hash (Schleimer et al., "Winnowing", 2003). Equal
windows have equal anchors, so a window whose anchor occurs only once cannot repeat. Adjacent windows usually share an
anchor, so only a small fraction of the positions is shuffled, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.arrays import Words
from cardlake.llm.frames import attach, hint_hash_join, map_chunks, with_struct_fields
from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables

SPANS_TYPE = "array<struct<start: long, end: long>>"
# Maximum windows per segment. Longer segments are split to bound row size and suffix sort depth.
SEGMENT_WINDOWS = 4096
_WINDOWS_PER_STEP = 2**15

# Splits texts into units. Returns an integer per unit, the text offsets, and a function that extracts unit ranges.
UnitSplitter = Callable[
    [pa.Array],
    tuple[np.ndarray, np.ndarray, Callable[[np.ndarray, np.ndarray], pa.Array]],
]


def byte_units(texts: pa.Array):
    data, offsets = arrays.bytes_of(texts)

    def extract_ranges(starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return pa.array(
            [data[start:end].tobytes() for start, end in bounds], pa.binary()
        )

    return data, offsets, extract_ranges


def word_units(texts: pa.Array):
    words = Words.split(*arrays.bytes_of(texts))

    def extract_ranges(starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        selected_words = words.strings().take(arrays.ranges(starts, lengths))
        return pc.binary_join(
            arrays.list_array(selected_words, arrays.lengths_to_offsets(lengths)),
            pa.scalar(b" "),
        )

    return words.hashes(), words.offsets, extract_ranges


def _anchor_runs(
    values: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, anchor position and anchor hash for each run of windows that share an anchor."""
    ngram_size = (window + 2) // 3
    ngrams_per_window = window - ngram_size + 1
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for chunk_start in range(0, len(values) - window + 1, _WINDOWS_PER_STEP):
        hashes = arrays.ngram_hashes(
            values[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1],
            ngram_size,
        )
        minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        first_windows = arrays.run_starts(minimizers)
        anchor_idx = minimizers[first_windows].astype(np.uint32).astype(np.int64)
        runs.append(
            (
                chunk_start + first_windows,
                chunk_start + anchor_idx,
                hashes[anchor_idx].view(np.int64),
            )
        )
    first_windows, positions, hashes = (
        np.concatenate(column) for column in zip(*runs, strict=True)
    )
    unique_idx = arrays.run_starts(positions)
    return first_windows[unique_idx], positions[unique_idx], hashes[unique_idx]


def _compute_anchors(texts: pa.Array, splitter: UnitSplitter, window: int) -> dict:
    values, offsets, _ = splitter(texts)
    starts, positions, hashes = _anchor_runs(values, window)
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    ends = np.minimum(
        np.append(starts, len(values))[1:], offsets[text_idx + 1] - window + 1
    )
    starts = np.maximum(starts, offsets[text_idx])
    in_bounds = starts < ends
    runs = arrays.struct_array(
        anchor=hashes[in_bounds],
        first=(starts - offsets[text_idx])[in_bounds],
        windows=(ends - starts)[in_bounds],
    )
    return {
        "runs": arrays.list_array(
            runs, np.searchsorted(text_idx[in_bounds], np.arange(len(offsets)))
        )
    }


def _build_segments(
    texts: pa.Array, runs: pa.Array, splitter: UnitSplitter, window: int
) -> dict:
    """Merge each text's adjacent runs with the same ``home`` into segments and extract their content."""
    _, offsets, extract_ranges = splitter(texts)
    run_offsets, first_windows, window_counts, homes = arrays.flatten_struct_lists(
        runs, "first", "windows", "home"
    )
    text_idx = arrays.parent_indices(run_offsets)
    group_starts = arrays.run_starts(
        text_idx, homes, first_windows - arrays.lengths_to_offsets(window_counts)[:-1]
    )
    total_windows = np.add.reduceat(window_counts.astype(np.int64), group_starts)

    segment_counts = -(-total_windows // SEGMENT_WINDOWS)
    window_offsets = SEGMENT_WINDOWS * arrays.ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    run_idx = np.repeat(group_starts, segment_counts)
    starts = first_windows[run_idx] + window_offsets
    lengths = (
        np.minimum(
            np.repeat(total_windows, segment_counts) - window_offsets, SEGMENT_WINDOWS
        )
        + window
        - 1
    )
    contents = extract_ranges(offsets[text_idx[run_idx]] + starts, lengths)
    segments = arrays.struct_array(
        start=starts, end=starts + lengths, home=homes[run_idx], content=contents
    )
    return {
        "segments": arrays.list_array(
            segments, np.searchsorted(text_idx[run_idx], np.arange(len(offsets)))
        )
    }


def candidate_segments(
    docs: DataFrame,
    splitter: UnitSplitter,
    window: int,
    work: WorkTables,
    assign_homes: bool = False,
) -> DataFrame:
    """Return segments (``doc_id``, ``start``, ``end``, ``content``) that cover each repeated window exactly once.

    With ``assign_homes``, a segment's ``home`` is the smallest ``doc_id`` that contains its anchors. Equal windows then
    share a ``home``, so it can serve as a partition key. Otherwise ``home`` is 0.
    """
    if window < 1:
        raise ValueError("A window needs at least one unit.")
    with WorkTables(docs.sparkSession, "anchors") as staging:
        schema = "runs array<struct<anchor: long, first: int, windows: int>>"
        anchors_col = map_chunks(
            lambda: lambda texts: _compute_anchors(texts, splitter, window),
            schema,
            "text",
        )
        anchors = staging.table(
            with_struct_fields(docs, anchors_col).select("doc_id", "runs")
        ).select("doc_id", F.inline("runs"))
        home = F.min("doc_id") if assign_homes else F.lit(0).cast("long")
        anchor_counts = anchors.groupBy("anchor").agg(
            F.count("*").alias("occurrences"), home.alias("home")
        )
        repeated_anchors = staging.table(
            anchor_counts.where(F.col("occurrences") > 1).drop("occurrences")
        )
        candidate_runs = lookup(
            anchors, repeated_anchors.hint("shuffle_hash"), ["anchor"], "inner"
        )
        runs = F.sort_array(F.collect_list(F.struct("first", "windows", "home"))).alias(
            "runs"
        )
        runs_by_doc = staging.table(candidate_runs.groupBy("doc_id").agg(runs))

        schema = "segments array<struct<start: long, end: long, home: long, content: binary>>"
        segments_col = map_chunks(
            lambda: lambda texts, runs: _build_segments(texts, runs, splitter, window),
            schema,
            "text",
            "runs",
        )
        candidate_docs = docs.join(hint_hash_join(runs_by_doc), "doc_id")
        return work.table(
            with_struct_fields(candidate_docs, segments_col).select(
                "doc_id", F.inline("segments")
            )
        )


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments by content, keeping the first occurrence and adding the occurrence count as ``copies``."""
    first = F.min(F.struct("doc_id", "start", "end", "home", "content")).alias("first")
    grouped = segments.groupBy(F.unhex(F.sha2("content", 256))).agg(
        first, F.count("*").alias("copies")
    )
    return grouped.select("first.*", "copies")


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect rows with ``start`` and ``end`` into one ``spans`` array per ``doc_id``."""
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict]:
    """Merge each text's spans and return their text indices, batch-relative starts and ends, and the output fields."""
    span_offsets, starts, ends = arrays.flatten_struct_lists(spans, "start", "end")
    # Pad by one unit between texts so that spans from different texts never merge.
    padded_offsets = offsets + np.arange(len(offsets))
    shift = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    starts, ends = arrays.merge_ranges(starts + shift, ends + shift)
    text_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    bounds = np.searchsorted(text_idx, np.arange(len(offsets)))
    fields = {
        "n_removed": np.diff(arrays.lengths_to_offsets(ends - starts)[bounds]),
        "spans": arrays.list_array(
            arrays.struct_array(
                start=starts - padded_offsets[text_idx],
                end=ends - padded_offsets[text_idx],
            ),
            bounds,
        ),
    }
    return text_idx, starts - text_idx, ends - text_idx, fields


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges from the texts. Ranges must be sorted and must not cross text boundaries."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_before = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return arrays.to_binary_array(data[keep_mask], offsets - removed_before)


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[pa.Array, pa.Array], dict],
    schema: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each text and its spans from :func:`spans_by_document`, adding the fields to ``docs``."""
    joined, attached_col = attach(docs, spans)
    return with_struct_fields(
        joined, map_chunks(lambda: remove_fn, schema, "text", attached_col["spans"])
    ).drop(attached_col)
