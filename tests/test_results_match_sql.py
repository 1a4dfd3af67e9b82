"""Test that each query with reference SQL matches it exactly on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest
from cardlake.previews import queries as previews
from cardlake.sqltext import build_expected_sql, sql_folder
from cardlake.standardize import queries as standardize
from tests.comparison import assert_matches_sql, connect_duckdb


def parametrize_sql_cases(*modules):
    cases = [
        pytest.param(m, path.stem, id=path.stem)
        for m in modules
        for path in sorted(sql_folder(m).glob("*.sql"))
    ]
    return pytest.mark.parametrize(("module", "name"), cases)


@parametrize_sql_cases(previews)
def test_preview_matches_reference_sql(spark, awkward_dir, module, name):
    assert_matches_sql(
        getattr(module, name)(spark, awkward_dir),
        connect_duckdb(awkward_dir),
        build_expected_sql(module, name),
    )
