"""CSV and JSON record boundary detection within a byte range, used by :mod:`cardlake.sources.pieces`.

All structural characters are ASCII, so a range may safely start or end inside a multi-byte character.
"""

from __future__ import annotations

import codecs
import json
from typing import BinaryIO

import numpy as np

from cardlake.sources.pieces import RangeTransition, RecordSyntax

# Scanner states: outside or inside quotes.
OUTSIDE, INSIDE = STATES = (0, 1)
JSON_WHITESPACE = " \t\r\n"
EMPTY = "empty"
ARRAY = "array"
OBJECT = "object"
LINES = "lines"

_WHITESPACE_BYTES = JSON_WHITESPACE.encode()
_SNIFF_BYTES = 2**16


def _find_byte_offsets(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(target_bytes)] = True
    return np.flatnonzero(
        data == target_bytes[0] if len(target_bytes) == 1 else lookup_table[data]
    )


def _find_odd_runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each odd-length run of consecutive offsets."""
    start_indices = np.flatnonzero(np.diff(offsets, prepend=-2) > 1)
    lengths = np.diff(start_indices, append=len(offsets))
    starts = offsets[start_indices[lengths % 2 == 1]]
    return starts, starts + lengths[lengths % 2 == 1]


def _build_transition(
    end_state: int, record_ends: np.ndarray, depth: int = 0, level: int = 0
) -> RangeTransition:
    first, last = (record_ends[0], record_ends[-1]) if len(record_ends) else (0, 0)
    return RangeTransition(
        int(end_state), len(record_ends), int(first), int(last), int(depth), int(level)
    )


def _bom_length(data: bytes, at_start: bool) -> int:
    return len(codecs.BOM_UTF8) if at_start and data.startswith(codecs.BOM_UTF8) else 0


class QuotedCsvSyntax(RecordSyntax):
    """Finds record boundaries in CSV with quoted fields.

    A quote opens a quoted field only at the start of a field, and an escaped (doubled) quote leaves the state
    unchanged, so only odd-length runs of quotes matter. A run at the start of a field toggles the state. Any other run
    is a closing quote or a literal character, and so resets the state to ``OUTSIDE``. The state is therefore the parity
    of the toggles since the last reset, and it depends on the range's initial state only until the first reset.
    """

    header_records = 1

    def effects(self, data: bytes, at_start: bool) -> list[RangeTransition]:
        bom_length = _bom_length(data, at_start)
        # Every range starts at the beginning of a line, so it is safe to prepend an empty line as padding.
        buffer = np.frombuffer(b"\n\n" + data[bom_length:], np.uint8)
        offset_shift = bom_length - 2
        run_starts, _ = _find_odd_runs(_find_byte_offsets(buffer, b'"'))
        is_reset = np.append(False, ~np.isin(buffer[run_starts - 1], list(b",\n")))
        run_counts = np.arange(len(run_starts) + 1)
        last_reset = np.maximum.accumulate(run_counts * is_reset)

        newlines = _find_byte_offsets(buffer, b"\n")[2:]
        preceding_offsets = newlines - 1 - (buffer[newlines - 1] == ord("\r"))
        newlines = newlines[buffer[preceding_offsets] != ord("\n")]
        transitions = []
        for initial_state in STATES:
            states = (run_counts - last_reset + initial_state * (last_reset == 0)) % 2
            transitions.append(
                _build_transition(
                    states[-1],
                    newlines[states[np.searchsorted(run_starts, newlines)] == OUTSIDE]
                    + 1
                    + offset_shift,
                )
            )
        return transitions


class JsonArraySyntax(RecordSyntax):
    """Finds element boundaries in a top-level JSON array: commas outside strings at nesting depth 1.

    No comma in the array has a lower depth, so each range only needs to report the commas at its minimum depth.
    """

    record_level, opening, closing = 1, b"[", b"]"

    def align(self, stream: BinaryIO, offset: int) -> int:
        """Advance ``offset`` so that the range does not start right after a backslash, with an escape pending.

        Ranges are not aligned to line breaks because a line can be arbitrarily long.
        """
        stream.seek(offset - 1)
        while stream.read(1) == b"\\":
            pass
        return stream.tell()

    def effects(self, data: bytes, at_start: bool) -> list[RangeTransition]:
        buffer = np.frombuffer(data, np.uint8)
        is_quote = np.append(buffer == ord('"'), False)
        is_quote[_find_odd_runs(_find_byte_offsets(buffer, b"\\"))[1]] = False
        quotes = np.flatnonzero(is_quote)
        delimiters = _find_byte_offsets(buffer, b"[]{},")
        transitions = []
        quote_parity = np.searchsorted(quotes, delimiters) % 2
        for initial_state in STATES:
            offsets = delimiters[quote_parity == initial_state]
            is_comma = buffer[offsets] == ord(",")
            depth_deltas = np.where(
                is_comma, 0, np.where(np.isin(buffer[offsets], list(b"[{")), 1, -1)
            )
            comma_depths = np.cumsum(depth_deltas)[is_comma]
            min_depth = comma_depths.min() if len(comma_depths) else 0
            record_ends = offsets[is_comma][comma_depths == min_depth] + 1
            transitions.append(
                _build_transition(
                    (initial_state + len(quotes)) % 2,
                    record_ends,
                    depth_deltas.sum(),
                    min_depth,
                )
            )
        return transitions


class JsonLinesSyntax(RecordSyntax):
    """Treats every non-blank line as a record, whether or not it is valid JSON."""

    def effects(self, data: bytes, at_start: bool) -> list[RangeTransition]:
        lines = data[_bom_length(data, at_start) :].split(b"\n")
        return [
            RangeTransition(
                OUTSIDE,
                sum(1 for line in lines if line.strip(_WHITESPACE_BYTES)),
                last=len(data),
            )
        ]


def sniff_json(stream: BinaryIO) -> str:
    """Detect a file's JSON layout from its first bytes. ``object`` means that the sample fits a single JSON value.

    JSON tokens never span lines, so a sample that ends at a line boundary can be the prefix of a single object only if
    the parser reaches the end of the sample.
    """
    stream.seek(0)
    sample = (
        stream.read(_SNIFF_BYTES)
        .removeprefix(codecs.BOM_UTF8)
        .lstrip(_WHITESPACE_BYTES)
    )
    while not sample and (chunk := stream.read(_SNIFF_BYTES)):
        sample = chunk.lstrip(_WHITESPACE_BYTES)
    if not sample.startswith(b"{"):
        return ARRAY if sample.startswith(b"[") else LINES
    sample += stream.readline() + next(
        (line for line in stream if line.strip(_WHITESPACE_BYTES)), b""
    )
    text = sample.decode(errors="replace").rstrip(JSON_WHITESPACE)
    try:
        json.loads(text, parse_int=str)
    except json.JSONDecodeError as error:
        return LINES if error.pos < len(text) else OBJECT
    except RecursionError:
        return LINES
    return OBJECT
