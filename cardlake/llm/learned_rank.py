"""A learned index of the byte offsets of code points, words or lines in a text.

A boundary's byte offset is nearly a linear function of its rank. The index stores a piecewise linear approximation
with bounded error, plus a residual of a few bits per boundary (Boffa, Ferragina and Vinciguerra, 2021). Exact
segments, such as those over ASCII code points, store no residuals.

Fitting runs in NumPy on the executors. Lookups use native Spark expressions, so a stored index can be reused by any
number of later passes without Python UDFs and without scanning the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.frames import evaluate_once, map_chunks
from cardlake.llm.long_texts import TextParts

# Longer texts are fitted in parts of about this many bytes, and the parts' segments are concatenated.
PART_BYTES = 2**17
# Slopes are fixed-point numbers, so that NumPy and Spark predict identical offsets.
SLOPE_BITS = 24
_SEGMENT_SCHEMA = "struct<rank: long, offset: long, slope: long, first_residual: long>"
INDEX_SCHEMA = f"units long, residual_bits int, segments array<{_SEGMENT_SCHEMA}>, residuals binary"


def _code_point_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark word starts. Whitespace belongs to the preceding word, or to the first word at the start of a text."""
    words = arrays.Words.split(data, offsets)
    is_start = np.zeros(len(data), bool)
    is_start[
        np.delete(words.starts, words.offsets[:-1][np.diff(words.offsets) > 0])
    ] = True
    return is_start


def _line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


class TextUnit(NamedTuple):
    """Boundary rules for one kind of text unit.

    ``starts`` returns a mask of the bytes that begin a unit; the first byte of each text is handled by the caller.
    ``after`` is a regex whose matches always end on a unit boundary.
    """

    starts: Callable[[np.ndarray, np.ndarray], np.ndarray]
    after: bytes


UNITS = {
    "code point": TextUnit(_code_point_starts, rb"(?=[^\x80-\xbf])"),
    "word": TextUnit(_word_starts, rb"\S\s++"),
    "line": TextUnit(_line_starts, rb"\n"),
}


def find_boundaries(
    data: np.ndarray, offsets: np.ndarray, unit: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of unit boundaries and the list offsets that group them by text.

    A text's boundaries are the byte offset of each unit within the text, followed by the text's length.
    """
    is_start = UNITS[unit].starts(data, offsets)
    is_start[offsets[:-1][np.diff(offsets) > 0]] = True
    positions = np.flatnonzero(is_start)
    unit_offsets = np.searchsorted(positions, offsets)
    list_offsets = unit_offsets + np.arange(len(offsets))
    return (
        np.insert(positions, unit_offsets[1:], offsets[1:])
        - np.repeat(offsets[:-1], np.diff(list_offsets)),
        list_offsets,
    )


def _fit_slopes_and_residuals(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a line through the endpoints of each segment, and return the slopes and each value's signed residual."""
    slopes = (
        values[starts + lengths - 1] - values[starts] << SLOPE_BITS
    ) // np.maximum(lengths - 1, 1)
    local_ranks = arrays.ranges(np.zeros_like(starts), lengths)
    predicted = np.repeat(values[starts], lengths) + (
        np.repeat(slopes, lengths) * local_ranks >> SLOPE_BITS
    )
    return slopes, values[np.repeat(starts, lengths) + local_ranks] - predicted


def fit_segments(
    values: np.ndarray, offsets: np.ndarray, max_spread: int
) -> np.ndarray:
    """Return segment start indices such that the range of each segment's residuals is at most ``max_spread``.

    Segments never span two texts. A segment that exceeds the bound is split in proportion to its residual range and
    refitted. A single value always fits, so this terminates after a logarithmic number of iterations.
    """
    starts, lengths, accepted = offsets[:-1], np.diff(offsets), []
    while len(starts):
        errors = _fit_slopes_and_residuals(values, starts, lengths)[1]
        error_starts = arrays.lengths_to_offsets(lengths)[:-1]
        spreads = np.maximum.reduceat(errors, error_starts) - np.minimum.reduceat(
            errors, error_starts
        )
        accepted.append(starts[spreads <= max_spread])
        n_splits = np.where(
            spreads <= max_spread,
            0,
            np.minimum(1 + spreads // (max_spread + 1), lengths),
        )
        split, parent = arrays.ranges(np.zeros_like(n_splits), n_splits), np.repeat(
            np.arange(len(n_splits)), n_splits
        )
        new_starts, new_ends = (
            starts[parent] + lengths[parent] * i // n_splits[parent]
            for i in (split, split + 1)
        )
        starts, lengths = new_starts, new_ends - new_starts
    return np.sort(np.concatenate(accepted))


def _build_index_array(
    values: np.ndarray, offsets: np.ndarray, residual_bits: int
) -> pa.Array:
    """Build a struct of ``units``, ``segments`` and ``residuals`` for each text from its boundaries."""
    starts = fit_segments(values, offsets, 2**residual_bits - 1)
    lengths = np.diff(starts, append=len(values))
    segment_offsets = np.searchsorted(starts, offsets)
    text_indices = arrays.parent_indices(segment_offsets)
    # Shift each intercept by the segment's minimum error so that residuals are non-negative.
    slopes, errors = _fit_slopes_and_residuals(values, starts, lengths)
    min_errors = np.minimum.reduceat(errors, starts)
    residual_counts = np.where(
        np.maximum.reduceat(errors, starts) > min_errors, lengths, 0
    )

    # Each segment's residuals are byte-aligned.
    per_byte = 8 // residual_bits
    byte_offsets = arrays.lengths_to_offsets(-(-residual_counts // per_byte))
    slots = np.zeros(byte_offsets[-1] * per_byte, np.uint8)
    residuals = errors[arrays.ranges(starts, residual_counts)] - np.repeat(
        min_errors, residual_counts
    )
    slots[arrays.ranges(byte_offsets[:-1] * per_byte, residual_counts)] = residuals
    packed = np.zeros(byte_offsets[-1], np.uint8)
    for slot in range(per_byte):
        packed |= slots[slot::per_byte] << slot * residual_bits

    first_residual = (
        byte_offsets[:-1] - byte_offsets[segment_offsets][text_indices]
    ) * per_byte
    segments = arrays.struct_array(
        rank=starts - offsets[text_indices],
        offset=values[starts] + min_errors,
        slope=slopes,
        first_residual=pa.array(first_residual, mask=residual_counts == 0),
    )
    return arrays.struct_array(
        units=np.diff(offsets) - 1,
        segments=arrays.list_array(segments, segment_offsets),
        residuals=arrays.to_binary_array(packed, byte_offsets[segment_offsets]),
    )


def _non_redundant_segments(segments: pa.Array) -> np.ndarray:
    """Return segment indices, omitting segments that only extend an exact, integer-slope line in the same text."""
    rank, offset, slope = (
        segments.field(name).to_numpy() for name in ("rank", "offset", "slope")
    )
    exact = np.asarray(segments.field("first_residual").is_null()) & (
        slope % 2**SLOPE_BITS == 0
    )
    collinear = (np.diff(slope) == 0) & (
        np.diff(offset) == np.diff(rank) * (slope[1:] >> SLOPE_BITS)
    )
    return np.flatnonzero(
        ~np.append(False, exact[:-1] & exact[1:] & collinear & (rank[1:] > 0))
    )


def build_indexes(
    texts: pa.Array, unit: str, residual_bits: int, part_bytes: int = PART_BYTES
) -> dict:
    """Return the :data:`INDEX_SCHEMA` fields for each text, rebasing each part's segments onto the full text."""
    parts = TextParts.cut(texts, part_bytes, UNITS[unit].after)
    fitted = pa.concat_arrays(
        [
            _build_index_array(*find_boundaries(*batch, unit), residual_bits)
            for batch in parts.steps()
        ]
    )
    unit_counts = fitted.field("units").to_numpy()
    part_segments = fitted.field("segments").flatten()
    list_offsets = fitted.field("segments").offsets.to_numpy()
    (packed, byte_offsets), part_indices = arrays.bytes_of(
        fitted.field("residuals")
    ), arrays.parent_indices(list_offsets)

    def rebase_field(name: str, part_sizes: np.ndarray) -> pa.Array:
        return pc.add(part_segments.field(name), parts.before(part_sizes)[part_indices])

    segments = arrays.struct_array(
        rank=rebase_field("rank", unit_counts),
        offset=rebase_field("offset", np.diff(parts.bounds)),
        slope=part_segments.field("slope"),
        first_residual=rebase_field(
            "first_residual", np.diff(byte_offsets) * (8 // residual_bits)
        ),
    )
    retained = _non_redundant_segments(segments)
    return {
        "units": np.diff(arrays.lengths_to_offsets(unit_counts)[parts.firsts]),
        "residual_bits": np.full(len(texts), residual_bits),
        "segments": arrays.list_array(
            segments.take(retained),
            np.searchsorted(retained, list_offsets[parts.firsts]),
        ),
        "residuals": arrays.to_binary_array(packed, byte_offsets[parts.firsts]),
    }


def index_boundaries(
    docs: DataFrame,
    unit: str = "code point",
    residual_bits: int = 4,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a ``boundary_index`` column that encodes the number of ``units`` in ``text`` and the byte offset of each.

    A higher ``residual_bits`` allows a larger error and therefore fewer segments; lookups are exact at any setting.
    A null text is treated as empty and has no units. Texts are never truncated, and each row is indexed independently.
    An existing ``boundary_index`` column is overwritten and other columns pass through. Empty input gives empty
    output. ``part_bytes`` bounds memory use during fitting and does not affect lookup results.
    """
    if unit not in UNITS or residual_bits not in (1, 2, 4, 8):
        raise ValueError(
            f"The unit must be one of {', '.join(UNITS)}, and a residual has 1, 2, 4 or 8 bits."
        )
    build = partial(
        build_indexes, unit=unit, residual_bits=residual_bits, part_bytes=part_bytes
    )
    index_col = map_chunks(
        lambda: build,
        INDEX_SCHEMA,
        F.col("text").cast("binary"),
        chunk_bytes=PART_BYTES,
    )
    return docs.withColumn("boundary_index", index_col)


def byte_offset_at_rank(index: Column, rank: Column) -> Column:
    """Return the byte length of the first ``rank`` units, computed as the segment's prediction plus the residual."""
    segments = index["segments"]
    bits = index["residual_bits"]

    def binary_search_step(position: Column, exponent: Column) -> Column:
        candidate = position + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(segments, candidate)["rank"] <= rank, candidate).otherwise(
            position
        )

    def decode_offset(segment: Column) -> Column:
        local_rank = rank - segment["rank"]
        first_bit = (segment["first_residual"] + local_rank) * bits
        byte = F.substring(
            index["residuals"], (F.shiftright(first_bit, 3) + 1).cast("int"), F.lit(1)
        )
        shifted = F.call_function(
            "shiftright",
            F.conv(F.hex(byte), 16, 10).cast("long"),
            (first_bit % 8).cast("int"),
        )
        residual = shifted % F.call_function("shiftleft", F.lit(1), bits)
        return (
            segment["offset"]
            + F.shiftright(segment["slope"] * local_rank, SLOPE_BITS)
            + F.coalesce(residual, F.lit(0))
        )

    exponents = F.sequence(
        F.ceil(F.log2(F.size(segments))).cast("int"), F.lit(0), F.lit(-1)
    )
    return evaluate_once(
        F.get(segments, F.aggregate(exponents, F.lit(0), binary_search_step)),
        decode_offset,
    )
