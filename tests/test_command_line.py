"""End-to-end tests for the command-line interface. All data is synthetic."""

from __future__ import annotations

import zipfile
from datetime import date

import pytest

from cardlake.__main__ import main
from cardlake.inputs import read_raw_table
from cardlake.standardize.outputs import Summary, read_summary
from cardlake.streaming.cards import CardFilesStream

ETL_DATE = "2025-10-15"
CARDS_CSV = "user,Card Index,Card Number,CVV\n0,0,0091000000000018,007\n0,0,0091000000000026,008\n1,0,12,123\n"
USERS_JSON = '[{"Person": "Ada Lin", "Current Age": 36}, {"PERSON": "Bo Öst"}, 5]'


def test_daily_pipeline_runs_end_to_end(spark, awkward_dir, lake, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "cards.csv").write_text(CARDS_CSV)
    (drop_dir / "users.json").write_text(USERS_JSON, encoding="utf-8")
    read_raw_table(spark, awkward_dir, "transactions").createOrReplaceTempView(
        "warehouse_transactions"
    )
    for command in (
        ["extract", "--table", "warehouse_transactions", "--limit", "100"],
        ["land", "cards", str(drop_dir)],
        ["land", "users", str(drop_dir)],
        ["daily"],
        ["assign-ids"],
        ["daily", "--entities", "users", "--redo"],
        ["load", "users", "--namespace", "command_line"],
    ):
        main([*command, "--lake", lake.root, "--date", ETL_DATE])

    assert read_summary(spark, lake, "transactions", ETL_DATE).total == 100
    assert read_summary(spark, lake, "cards", ETL_DATE) == Summary(ETL_DATE, 2, 1, 1)
    assert read_summary(spark, lake, "users", ETL_DATE) == Summary(ETL_DATE, 3, 2, 1)
    assert spark.table("command_line.users").count() == 2


def test_standardize_preserves_leading_zeros_and_keeps_first_duplicate(
    spark, lake, tmp_path
):
    (tmp_path / "cards.csv").write_text(CARDS_CSV)
    (tmp_path / "users.json").write_text(
        '{"user_id": 1, "person": "Zed"}\n{broken\n{"USER_ID": 1, "Person": "Ada"}\n'
    )
    for entity, filename in (("cards", "cards.csv"), ("users", "users.json")):
        main(
            [
                "standardize",
                entity,
                str(tmp_path / filename),
                "--lake",
                lake.root,
                "--date",
                ETL_DATE,
            ]
        )
    assert tuple(
        spark.read.parquet(lake.accepted("cards", ETL_DATE))
        .select("card_number", "cvv_digits")
        .first()
    ) == (
        "0091000000000018",
        "007",
    )
    assert [
        row.person_name
        for row in spark.read.parquet(lake.accepted("users", ETL_DATE)).collect()
    ] == ["Zed"]
    assert read_summary(spark, lake, "users", ETL_DATE) == Summary(ETL_DATE, 2, 1, 1)


def test_archives_command_accepts_custom_member_names(spark, lake, tmp_path):
    with zipfile.ZipFile(tmp_path / "delivery.zip", "w") as archive:
        archive.writestr("export/bank_cards.csv", CARDS_CSV)
        archive.writestr("export/users.json", USERS_JSON)
    main(
        [
            "archives",
            str(tmp_path / "delivery.zip"),
            "--cards-member",
            "bank_cards.csv",
            "--lake",
            lake.root,
            "--date",
            ETL_DATE,
        ]
    )
    assert read_summary(spark, lake, "cards", ETL_DATE) == Summary(ETL_DATE, 2, 1, 1)


def test_query_writes_json_output(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "ingest.table_shapes",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--json",
        ]
    )
    assert spark.read.json(f"{tmp_path}/table_shapes").count() == 3


def test_stream_processes_each_file_once_across_runs(spark, lake, tmp_path):
    partition_dir = tmp_path / "drop" / f"ingest_date={ETL_DATE}"
    partition_dir.mkdir(parents=True)
    for filename, text in (
        ("first.csv", CARDS_CSV),
        ("second.csv", CARDS_CSV),
        ("keyless.csv", "CVV\n007\n"),
    ):
        (partition_dir / filename).write_text(text)
        main(["stream", "card-files", str(partition_dir.parent), "--lake", lake.root])
    assert CardFilesStream(spark, lake).result().collect() == [
        (date.fromisoformat(ETL_DATE), 3, 1, 6, 4, 2)
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [("extract", "a table or a query"), ("daily", "were landed")],
)
def test_usage_errors_exit_with_clear_message(spark, lake, command, message):
    with pytest.raises(SystemExit, match=message):
        main([command, "--lake", lake.root, "--date", ETL_DATE])
