"""Tests for lake maintenance: audits, restatements, user erasure, and stable IDs and keys. All users are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from cardlake.ingest.returning_users import carry_over_ids
from cardlake.inputs import read_raw_table
from cardlake.plans import USERS
from cardlake.session import create_local_df
from cardlake.sources.files import SPLIT_BYTES_CONF
from cardlake.standardize import outputs, routes
from cardlake.standardize.audit import audit_transactions

ETL_DATES = ["2025-01-01", "2025-01-02"]


def get_partition_mtimes(lake, day: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.root).rglob(f"*_date={day}/*")
    }


def test_unmatched_users_with_sparse_attributes_get_new_ids(spark, lake):
    existing_df, incoming_df = (
        USERS.accepted(
            create_local_df(
                spark, [(0, 0, name)], "src_row long, user_id long, person string"
            ),
            ["src_row"],
        )
        for name in ("Ann Alpha", "Bob Omega")
    )
    assert (
        carry_over_ids(existing_df, incoming_df.drop("user_id"), 0, lake, ETL_DATES[0])
        .first()
        .user_id
        == 1
    )


def test_removed_user_ids_are_never_reused(spark, lake):
    def make_users(*rows: tuple):
        schema = "src_row long, user_id long, person string, address string, total_debt string, birth_year int"
        return USERS.accepted(create_local_df(spark, rows, schema), keep=["src_row"])

    existing_df = make_users(
        (0, 0, "Ada King", "1 Elm", "$5", 1980), (1, 1, "Bo Lee", "2 Oak", "$6", 1990)
    )
    day1_df = make_users(
        (0, 0, "Cy Ito", "3 Ash", "$7", 1970), (1, 1, "Ada King", "9 Fir", "$5", 1980)
    ).drop("user_id")
    keyed_df = carry_over_ids(existing_df, day1_df, 1, lake, ETL_DATES[0])
    assert {
        row.person_name: (row.user_id, row.is_new) for row in keyed_df.collect()
    } == {
        "Ada King": (0, False),
        "Cy Ito": (2, True),
    }
    day2_df = make_users((0, 0, "Di Roy", "4 Yew", "$8", 1960)).drop("user_id")
    assert (
        carry_over_ids(existing_df.where("user_id = 0"), day2_df, 0, lake, ETL_DATES[1])
        .first()
        .user_id
        == 3
    )
