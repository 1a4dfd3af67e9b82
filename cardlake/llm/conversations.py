"""Repair conversation structure: an optional system turn, followed by alternating user and assistant turns.

1. Turns are range-partitioned, sorted and split into bounded blocks, so no task holds an entire long conversation.
2. Each block is reduced to a signature of roles and faults. The solver does not need the text.
3. Distinct signatures are reversed and sorted to group common suffixes, then solved with the automaton in
   :mod:`cardlake.llm.repair_automaton`. The work scales with the number of distinct suffixes, not the corpus size.
4. Multi-block conversations chain their blocks' routes using only the costs. The edits are then joined to the turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardlake.llm.arrays import bytes_of
from cardlake.llm.repair_automaton import (
    DROPPED,
    END,
    EditCosts,
    SuffixAutomaton,
    choose_routes,
)
from cardlake.operators.joins import lookup
from cardlake.operators.numbering import range_partition_and_sort
from cardlake.storage import WorkTables

BLOCK_TURNS = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")
# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITESPACE = " \t\n\x0b\x0c\r"
# Ties on turn and role are broken by a text prefix of this many characters, then by the content hash.
_SORT_PREFIX_LENGTH = 64
_ROUTES_SCHEMA = "array<struct<entering: int, leaving: int, cost: long, audit: string, roles: string>>"
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal")
_BLOCK_KEY = ("conv_id", "block")


class RepairResult(NamedTuple):
    """``report`` has one row per conversation; ``turns`` has one row per turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _order_turns(turns: DataFrame) -> DataFrame:
    """Sort the turns and add a content hash, text flags and an increasing ``place``, consecutive per partition."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    valid_turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long"), role, text
    )
    content_hash = F.unhex(
        F.sha2(
            F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256
        )
    )
    sort_keys = [
        "conv_id",
        "turn",
        "role",
        F.substring("text", 1, _SORT_PREFIX_LENGTH),
        "said",
    ]
    trimmed = F.rtrim("text", F.lit(_WHITESPACE))
    return range_partition_and_sort(
        valid_turns.withColumn("said", F.substring(content_hash, 1, 16)), sort_keys
    ).withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "blank": trimmed == "",
            "complete": trimmed.endswith(".")
            | trimmed.endswith("!")
            | trimmed.endswith("?"),
        }
    )


def _with_faults(ordered_turns: DataFrame, work: WorkTables) -> DataFrame:
    """Return each turn's first matching ``fault``, its role ``initial`` and its signature ``symbol``."""
    by_content = ordered_turns.where(~F.col("blank")).groupBy("conv_id", "said")
    duplicates = by_content.agg(
        F.min("place").alias("first_said"), F.count("*").alias("times")
    ).where(F.col("times") > 1)
    fault = (
        F.when(F.col("blank"), "blank")
        .when(F.col("place") > F.col("first_said"), "duplicate")
        .when(~F.col("complete"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (
        F.when(fault.isNull(), role)
        .when(fault == "truncated", F.upper(role))
        .otherwise(DROPPED)
    )
    return lookup(
        ordered_turns.drop("text"), work.table(duplicates), ["conv_id", "said"]
    ).select(
        "conv_id",
        "place",
        "turn",
        fault.alias("fault"),
        initial.alias("initial"),
        symbol.alias("symbol"),
    )


def _count_missing_turns(earlier: Column, later: Column) -> Column:
    """Count the turn numbers strictly between two adjacent turns."""
    return F.when(
        later["turn"] > earlier["turn"],
        F.try_subtract(later["turn"] - 1, earlier["turn"]),
    ).otherwise(0)


def _is_invalid_transition(earlier: Column, later: Column) -> Column:
    return F.coalesce(
        ~F.concat(earlier["initial"], later["initial"]).isin(*VALID_ROLE_TRANSITIONS),
        F.lit(False),
    ).cast("long")


def _blocks(flagged_turns: DataFrame, block_turns: int) -> DataFrame:
    """Aggregate turns into one row per block, with its fault counts and reversed signature (``backwards``).

    The signature of a conversation's last block ends in END.
    """
    members = F.sort_array(
        F.collect_list(F.struct("place", "turn", "initial", "symbol"))
    ).alias("members")
    fault_counts = (
        F.count_if(F.col("fault") == name).alias(name) for name in FAULT_TYPES
    )
    block = F.call_function("div", F.col("place"), F.lit(block_turns)).alias("block")

    def sum_pairwise(metric) -> Column:
        values = F.transform(
            "members", lambda member, i: metric(F.get("members", i - 1), member)
        )
        return F.aggregate(values, F.lit(0).cast("long"), F.try_add)

    block_stats = (
        flagged_turns.groupBy("conv_id", block)
        .agg(members, *fault_counts)
        .select(
            *_BLOCK_KEY,
            *FAULT_TYPES,
            sum_pairwise(_count_missing_turns).alias("gaps"),
            sum_pairwise(_is_invalid_transition).alias("illegal"),
            F.reverse(F.array_join("members.symbol", "")).alias("backwards"),
            F.element_at("members", 1).alias("first"),
            F.element_at("members", -1).alias("last"),
        )
    )
    block_window = Window.partitionBy("conv_id").orderBy("block")
    prev_turn = F.lag("last").over(block_window)
    is_last_block = F.lead("block").over(block_window).isNull()
    return block_stats.select(
        *_BLOCK_KEY,
        *FAULT_TYPES,
        F.try_add("gaps", _count_missing_turns(prev_turn, F.col("first"))).alias(
            "gaps"
        ),
        (F.col("illegal") + _is_invalid_transition(prev_turn, F.col("first"))).alias(
            "illegal"
        ),
        F.concat(F.when(is_last_block, END).otherwise(""), "backwards").alias(
            "backwards"
        ),
        F.col("first.place").alias("first_place"),
        (prev_turn.isNull() & is_last_block).alias("whole"),
    )


def solve_signatures(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the ``routes`` for each distinct signature in the ``backwards`` column.

    Signatures are range-partitioned and sorted, so a node is recomputed only if its suffix spans a partition boundary.
    """
    route_type = to_arrow_type(DataType.fromDDL(_ROUTES_SCHEMA))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(costs)
        for batch in (
            input_batch[i : i + 256]
            for input_batch in batches
            for i in range(0, len(input_batch), 256)
        ):
            routes = [
                automaton.routes(signature)
                for signature in batch["backwards"].to_pylist()
            ]
            yield batch.append_column("routes", pa.array(routes, route_type))

    distinct_signatures = signatures.select("backwards").distinct()
    sorted_signatures = distinct_signatures.repartitionByRange(
        "backwards"
    ).sortWithinPartitions("backwards")
    return sorted_signatures.mapInArrow(
        solve_partition, f"backwards string, routes {_ROUTES_SCHEMA}"
    )


def _select_block_routes(solved_blocks: DataFrame) -> DataFrame:
    """Select a ``route`` for each block. Only the few route states and costs per block are grouped by conversation."""

    def chain_routes(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        columns = (blocks[name].to_pylist() for name in ("entering", "leaving", "cost"))
        route_indices = choose_routes(
            [list(zip(*block, strict=True)) for block in zip(*columns, strict=True)]
        )
        return blocks.select(_BLOCK_KEY).append_column(
            "route", pa.array(route_indices, pa.int32())
        )

    route_costs = solved_blocks.select(
        *_BLOCK_KEY, "routes.entering", "routes.leaving", "routes.cost"
    )
    schema = f"conv_id {solved_blocks.schema['conv_id'].dataType.simpleString()}, block long, route int"
    return route_costs.groupBy("conv_id").applyInArrow(chain_routes, schema)


def _apply_edits(ordered_turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply each block's edit script (``audit``) to its turns."""

    def count_edits_except(edit_code: str, audit: Column) -> Column:
        return F.octet_length(F.replace(audit, F.lit(edit_code)))

    preceding_blocks = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_position = F.coalesce(
        F.sum(count_edits_except("D", F.col("audit"))).over(preceding_blocks), F.lit(0)
    )
    exploded = plans.withColumn("first_position", first_position).select(
        "*",
        F.posexplode(F.regexp_extract_all("audit", F.lit("."), 0)).alias(
            "step", "edit"
        ),
    )
    prior_edits = F.substring("audit", 1, F.col("step"))
    edits = exploded.select(
        "conv_id",
        "edit",
        (F.col("first_position") + count_edits_except("D", prior_edits)).alias(
            "position"
        ),
        (F.col("first_place") + count_edits_except("I", prior_edits)).alias("place"),
        F.when(F.substring("roles", F.col("step") + 1, 1) == "u", "user")
        .otherwise("assistant")
        .alias("given"),
    )
    keep_or_relabel = (
        edits.where(F.col("edit").isin("K", "R")).drop("conv_id").hint("shuffle_hash")
    )
    role = (
        F.when(F.col("edit") == "K", F.col("role"))
        .otherwise(F.col("given"))
        .alias("role")
    )
    retained = ordered_turns.join(keep_or_relabel, "place").select(
        "conv_id", "position", role, "text", "edit", "turn"
    )
    inserted = edits.where(F.col("edit") == "I").select(
        "conv_id", "position", "given", F.lit(""), "edit", F.lit(None)
    )
    return retained.union(inserted)


def repair_conversations(
    turns: DataFrame, costs: EditCosts | None = None, block_turns: int = BLOCK_TURNS
) -> RepairResult:
    """Detect the faults in each conversation and repair it with a minimum-cost edit script.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn gets the first fault that applies: blank,
    duplicate (same role and text as an earlier turn), or truncated (not ending in ``.``, ``!`` or ``?``). Blank and
    duplicate turns are always deleted. Roles are identified by their first character. Ties on cost are broken by the
    smallest ``audit`` in ASCII order.

    The report has counts of each fault type, of ``gaps`` in the turn numbers and of ``illegal`` role transitions, plus
    the ``cost`` and the ``audit`` (one initial per edit, in order). Repaired turns have a zero-based ``position``,
    ``role``, ``text``, ``edit`` and the original ``turn``. ``block_turns`` bounds the work per task and does not affect
    the result.

    A null role or text is treated as empty, and null turn numbers sort first. Rows with the same turn number are
    ordered by role and text prefix, and a repeated row counts as a duplicate. Long texts and conversations are
    processed in full; ``gaps`` is null if it overflows a long. Rows with a null ``conv_id`` are dropped, other columns
    are ignored, and empty input returns empty DataFrames.
    """
    with WorkTables(turns.sparkSession, "conversations") as work:
        ordered_turns = work.table(_order_turns(turns))
        blocks = work.table(_blocks(_with_faults(ordered_turns, work), block_turns))
        solved = lookup(
            blocks,
            work.table(solve_signatures(blocks, costs or EditCosts())),
            ["backwards"],
            "inner",
        )
        routed = solved.join(
            work.table(_select_block_routes(solved.where(~F.col("whole")))),
            list(_BLOCK_KEY),
            "left",
        )
        # Single-block conversations use route 0, which runs from the grammar's start state to its end state.
        route = F.col("routes")[F.coalesce("route", F.lit(0))].alias("taken")
        plans = routed.select(*_BLOCK_KEY, *_COUNT_COLUMNS, "first_place", route)
        plans = work.result(plans.select("*", "taken.*").drop("taken"))
        repaired = work.result(_apply_edits(ordered_turns, plans))
    audits = F.sort_array(F.collect_list(F.struct("block", "audit")))
    totals = (
        F.when(F.every(F.isnotnull(name)), F.try_sum(name)).alias(name)
        for name in (*_COUNT_COLUMNS, "cost")
    )
    return RepairResult(
        plans.groupBy("conv_id").agg(
            *totals, F.array_join(audits["audit"], "").alias("audit")
        ),
        repaired,
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash conversations incrementally, carrying over each batch's last one because it may continue in the next."""
    pending_id, digests = [], []
    for batch in batches:
        (data, offsets), first_rows = bytes_of(batch["line"]), np.flatnonzero(
            batch["position"].to_numpy() == 0
        )
        bounds = [*offsets[first_rows].tolist(), len(data)]
        if digests:
            digests[0].update(data[: bounds[0]])
        digests += [hashlib.sha256(data[start:end]) for start, end in pairwise(bounds)]
        ids = pa.concat_arrays([*pending_id, batch["conv_id"].take(first_rows)])
        if len(ids) > 1:
            yield pa.record_batch(
                {
                    "conv_id": ids[:-1],
                    "sha256": [digest.hexdigest() for digest in digests[:-1]],
                }
            )
        pending_id, digests = [ids[-1:]], digests[-1:]
    if digests:
        yield pa.record_batch(
            {"conv_id": pending_id[0], "sha256": [digests[0].hexdigest()]}
        )


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each conversation's newline-joined ``role:text`` lines from :class:`RepairResult` turns.

    SHA-256 is sequential, so one task must process all lines of a conversation. The lines are streamed from a sort that
    can spill, so a conversation never has to fit in memory. Conversations with no remaining turns produce no row.
    """
    line = F.concat(
        F.when(F.col("position") > 0, "\n").otherwise(""),
        F.concat_ws(":", "role", "text"),
    )
    lines = repaired.select("conv_id", "position", line.cast("binary").alias("line"))
    schema = (
        f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"
    )
    return (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(_stream_digests, schema)
    )
