"""Test conversation repair against a reference search over edit scripts. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from cardlake.llm.conversations import repair_conversations, transcript_digests
from cardlake.llm.repair_automaton import FINISHED, START, EditCosts, SuffixAutomaton
from cardlake.session import create_local_df
from tests.llm.plain_repair import find_min_cost_repair, repaired

SCHEMA = "conv_id long, turn long, role string, text string"


def generate_conversation(seed: int, num_turns: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(num_turns):
        turn = rng.choice([2 * i] * 8 + [None, 2 * i - 2, -5])
        role = rng.choice(
            [("user", "assistant")[i % 2]] * 6
            + ["system", "user", "tool", "admin", None]
        )
        text = rng.choice(
            [f"Turn {i}.", f"Why {i}? \n"] * 3 + [f"cut {i}", "Same!", "", "\t", None]
        )
        rows.append((turn, role, text))
    return rows


def collect_repairs(turns_df, **options) -> dict:
    report_df, repaired_df = repair_conversations(turns_df, **options)
    turns_by_conv = defaultdict(list)
    for row in repaired_df.orderBy("position").collect():
        assert row.position == len(turns_by_conv[row.conv_id]) and (
            row.edit != "I" or row.turn is None
        )
        turns_by_conv[row.conv_id].append((row.role, row.text))
    return {
        row.conv_id: (row[1:], turns_by_conv[row.conv_id])
        for row in report_df.collect()
    }


def test_automaton_matches_reference_and_shares_nodes_for_all_short_signatures():
    automaton = SuffixAutomaton(EditCosts())
    signatures = sorted(
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoSUAx", repeat=length)
    )
    for reversed_sig in signatures:
        rows = [(None, symbol.lower(), "") for symbol in reversed(reversed_sig)]
        violations = [
            "blank" if s == "x" else "truncated" if s.isupper() else None
            for s in reversed(reversed_sig)
        ]
        assert (
            automaton.solve("$" + reversed_sig)[START][FINISHED][:2]
            == find_min_cost_repair(rows, violations)[:2]
        )
    assert automaton.nodes == 1 + len(signatures)


def test_custom_costs_change_selected_edits():
    assert SuffixAutomaton(EditCosts()).solve("$u")[START][FINISHED] == (2, "D", "-")
    assert SuffixAutomaton(EditCosts(delete=9, insert=1)).solve("$s")[START][
        FINISHED
    ] == (2, "IR", "ua")
    assert SuffixAutomaton(EditCosts(rerole=9, delete=9, insert=1)).solve("$s")[START][
        FINISHED
    ] == (2, "KII", "sua")
    with pytest.raises(ValueError):
        SuffixAutomaton(EditCosts(insert=0))


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_repairs_match_reference_for_any_block_size(spark, no_broadcast, block_turns):
    chats = {seed: generate_conversation(seed, 1 + seed % 9) for seed in range(150)} | {
        -1: generate_conversation(-1, 400),
        -2: [(1, "user", "Hi.")] * 90,
    }
    chats[-3] = [
        (0, "user", "long " * 200_000 + "?"),
        (1, "assistant", "Yes. "),
        (2, "assistant", "No."),
    ]
    turns_df = create_local_df(
        spark,
        [(conv_id, *row) for conv_id, rows in chats.items() for row in rows],
        SCHEMA,
    ).repartition(3)
    assert collect_repairs(turns_df, block_turns=block_turns) == {
        conv_id: repaired(rows) for conv_id, rows in chats.items()
    }


def test_inserted_turns_are_positioned_correctly(spark):
    turns_df = create_local_df(
        spark,
        [(1, 0, "assistant", "A."), (1, 1, "assistant", "B."), (1, 2, "user", "C?")],
        SCHEMA,
    )
    ((report, turns),) = collect_repairs(
        turns_df, costs=EditCosts(rerole=9, delete=9, insert=1), block_turns=2
    ).values()
    assert report[-2:] == (3, "IKIKKI") and [text for _, text in turns] == [
        "",
        "A.",
        "",
        "B.",
        "C?",
        "",
    ]
    assert [role for role, _ in turns] == ["user", "assistant"] * 3


def test_very_long_conversation_is_distributed_across_tasks(spark, configured):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role")
    turns_df = spark.range(60_001).select(
        F.lit("x").alias("conv_id"), F.col("id").alias("turn"), role
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df, repaired_df = repair_conversations(
            turns_df.withColumn("text", F.format_string("%d.", "turn"))
        )
    assert report_df.collect() == [("x", 0, 0, 0, 0, 0, 2, "K" * 60_000 + "D")]
    assert (
        repaired_df.where(F.col("position") == F.col("turn")).count() == 60_000
        and len(repaired_df.inputFiles()) > 4
    )


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_digests_match_full_transcripts_for_any_arrow_batch_size(
    spark, configured, batch_rows
):
    chats = {
        f"c{n}": [("user", "é\n" * (pos % 3)) for pos in range(n * n)]
        for n in range(1, 15)
    }
    rows = [
        (conv_id, pos, *turn)
        for conv_id, turns in chats.items()
        for pos, turn in enumerate(turns)
    ]
    turns_df = create_local_df(
        spark, rows[::-1], "conv_id string, position long, role string, text string"
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = transcript_digests(turns_df).collect()
    transcripts = {
        conv_id: "\n".join(map(":".join, turns)).encode()
        for conv_id, turns in chats.items()
    }
    assert sorted(actual) == sorted(
        (conv_id, hashlib.sha256(text).hexdigest())
        for conv_id, text in transcripts.items()
    )
    assert transcript_digests(turns_df.limit(0)).collect() == []


def test_handles_null_conv_id_column_collisions_and_empty_input(spark):
    rows = [
        (None, 0, "user", "Lost.", 1, 1, 1),
        (1, 0, "user", "Hi.", 1, 1, 1),
        (1, 3, "user", "Hello.", 1, 1, 1),
    ]
    turns_df = create_local_df(
        spark, rows, f"{SCHEMA}, place int, audit int, _origin int"
    )
    assert collect_repairs(turns_df) == {
        1: ((2, 0, 0, 0, 1, 1, "KR"), [("user", "Hi."), ("assistant", "Hello.")])
    }
    assert collect_repairs(turns_df.limit(0)) == {}
