"""Test that expensive text parsing is not repeated unnecessarily. All test data is synthetic."""

from __future__ import annotations

from cardlake.sources.scans import scan_json_fields


def test_field_filter_does_not_reparse_json(spark, tmp_path):
    (tmp_path / "feed.json").write_text('{"ID": 1, "n": 1.50}\n{"id": 2}\nnot JSON\n')
    fields_df = scan_json_fields(
        spark, str(tmp_path), {"id": ["id"], "n": ["n"]}
    ).select("id", "n")
    filtered_df = fields_df.where("id = '1'")
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )
    assert filtered_df.collect() == [("1", "1.50")] and fields_df.collect()[1:] == [
        ("2", None),
        (None, None),
    ]
