"""Splittable readers for CSV, JSON and Parquet folders. Large files are read in parallel."""

from __future__ import annotations

import csv
import io
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cardlake.functions.numbers import format_plain_decimal
from cardlake.lake import Day, date_partition_path, iso_day
from cardlake.operators.shape import SchemaError, named
from cardlake.session import create_empty_df
from cardlake.sources import pieces
from cardlake.sources.csv_files import CSV, split_files
from cardlake.sources.evolving import DatePartitionedTable, infer_merged_schema
from cardlake.sources.files import RECORDS_BEFORE
from cardlake.sources.json_files import JSON, TYPE_MARKER, json_records
from cardlake.sources.syntaxes import LINES
from cardlake.storage import list_partition_values, read_head

BYTE_ORDER_MARK = "\ufeff"

# Captures the text up to the next number outside a JSON string, then the number itself.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
)
_EXPONENT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z"
# Compression formats that only Hadoop's own readers can decompress.
_HADOOP_CODECS = ("deflate", "lz4", "snappy")
_MAX_HEADER_BYTES = 2**20


def source_position() -> Column:
    """Return a scanned row's source position, which sorts in file order regardless of how the files are split."""
    ordinal = F.monotonically_increasing_id().alias("ordinal")
    return F.struct("_metadata.file_path", "_metadata.file_block_start", ordinal)


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _list_input_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files Spark finds at ``path`` as seekable sources, with their partition values in ``folders``."""
    files_df = spark.read.format("binaryFile").load(path)
    codec_error = F.raise_error(
        F.concat(
            "path", F.lit(" is compressed in a way that can only be read line by line.")
        )
    )
    source = F.when(
        F.substring_index("path", ".", -1).isin(*_HADOOP_CODECS), codec_error
    ).otherwise(F.col("path"))
    partition_values = F.struct(F.lit(0).alias("_"), *map(named, files_df.columns[4:]))
    listing_df = files_df.select("path", source, "length", partition_values)
    return pieces.ensure_seekable(
        listing_df.toDF("path", "source", "size_bytes", "folders")
    )


def _parse_records(
    reader: DataFrameReader, file_format: str, text_df: DataFrame
) -> DataFrame:
    """Parse a column of raw records with a Spark reader, including schema inference. The data stays in the JVM."""
    spark = text_df.sparkSession
    string_dataset = getattr(text_df._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(getattr(reader._jreader, file_format)(string_dataset), spark)


def _read_first_header(files_df: DataFrame) -> list[str]:
    (first_source,) = files_df.agg(F.min_by("source", "path")).first()
    head = (
        read_head(files_df.sparkSession, first_source, _MAX_HEADER_BYTES)
        if first_source
        else b""
    )
    return next(
        filter(
            None,
            csv.reader(io.StringIO(head.decode("utf-8-sig", "replace"), newline="")),
        ),
        [""],
    )


def _build_csv_schema(
    header: Sequence[str], records_df: DataFrame, infer: bool
) -> StructType:
    """Build a schema from the header. Empty and duplicate names get their index as a suffix, as in Spark's reader."""
    lower_names = [name.lower() for name in header]
    indexed_names = enumerate(header)
    reader = records_df.sparkSession.read.options(escape='"', inferSchema=True)
    names = [
        name if name and lower_names.count(name.lower()) == 1 else f"{name or '_c'}{i}"
        for i, name in indexed_names
    ]
    types = (
        [field.dataType for field in _parse_records(reader, "csv", records_df).schema]
        if infer
        else []
    )
    return StructType(
        list(map(StructField, names, types + [StringType()] * len(names)))
    )


def _scan_quoted_csv(
    spark: SparkSession, path: str, schema: StructType | None, infer: bool
) -> DataFrame:
    files_df = _list_input_files(spark, path)
    records = F.col("records")
    if schema is None:
        header = _read_first_header(files_df)
        actual_header, expected_header = (
            F.transform(names, lambda name: F.lower(name))
            for names in ("header", F.lit(header))
        )
        header_error = F.raise_error(F.concat("path", F.lit(" has another header.")))
        records = F.when(
            (F.size("header") == 0) | (actual_header == expected_header), records
        ).otherwise(header_error)
    split_df = split_files(pieces.read_files(files_df, CSV, ["path"]))
    df = split_df.select(
        "path",
        "folders",
        RECORDS_BEFORE,
        F.posexplode_outer(records).alias("number", "record"),
    )
    record_no = (F.col("number") + F.coalesce(RECORDS_BEFORE, F.lit(0))).alias(
        "record_no"
    )
    source_metadata = (
        F.col("folders")
        .withField("source_position", F.struct("path", record_no))
        .dropFields("_")
    )
    df = df.where(F.isnotnull("record")).select(
        "record", source_metadata.alias("_place")
    )
    schema = schema or _build_csv_schema(header, df.select("record"), infer)
    return df.select(
        F.inline(F.array(F.from_csv("record", schema.toDDL(), {"escape": '"'}))),
        "_place.*",
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    infer: bool = False,
    multi_line: bool = False,
    include_position: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Columns default to strings because schema inference strips leading zeros.

    All files must have the same columns in the same order, or the read fails; use :mod:`cardlake.sources.csv_files`
    for files that differ. ``multi_line`` allows line breaks inside quotes. Large files are still split across tasks,
    at the cost of an extra pass to find record boundaries. ``include_position`` adds a ``source_position`` column that
    sorts in file order.
    """
    if multi_line:
        df = _scan_quoted_csv(
            spark,
            path,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
            infer,
        )
        return df if include_position else df.drop("source_position")
    options = {"header": True, "escape": '"', "enforceSchema": schema is not None}
    df = spark.read.options(**options).csv(
        path, schema=schema, inferSchema=infer and schema is None
    )
    return (
        df.withColumn("source_position", source_position()) if include_position else df
    )


def scan_json_lines(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read JSON Lines with an explicit or inferred schema."""
    return spark.read.json(path, schema=schema)


def scan_json_fields(
    spark: SparkSession,
    path: str,
    keys_by_column: Mapping[str, Sequence[str]],
    required_cols: Sequence[str] = (),
    integer_cols: Collection[str] = (),
) -> DataFrame:
    """Read JSON Lines into string columns, for feeds with inconsistent key casing and value types.

    ``keys_by_column`` maps each output column to its candidate JSON keys, matched case-insensitively. Numbers are
    returned in plain decimal notation, with the fraction truncated in ``integer_cols``. A malformed line yields a row
    of nulls. The read fails if the feed has records but a column in ``required_cols`` is missing from all of them.
    """
    line = F.ltrim(F.col("value"), F.lit(BYTE_ORDER_MARK))
    text_df = spark.read.text(path).withColumn("source_position", source_position())
    passthrough_cols = text_df.columns[1:]
    lines_df = text_df.where(line.rlike(r"\S")).select(
        *passthrough_cols, line.alias("line")
    )
    # Quote numbers before parsing, or the parser would reformat them in its own floating-point notation.
    record = F.from_json(
        F.regexp_replace("line", _NEXT_UNQUOTED_NUMBER_PATTERN, f'$1"{TYPE_MARKER}$2"'),
        "map<string,string>",
    )

    def format_value(name: str) -> Column:
        value = F.replace(named(name), F.lit(TYPE_MARKER))
        number = F.when(
            value.rlike(_EXPONENT_PATTERN), format_plain_decimal(value)
        ).otherwise(value)
        number = F.substring_index(number, ".", 1) if name in integer_cols else number
        return F.when(named(name).startswith(TYPE_MARKER), number).otherwise(value)

    entries = F.struct(
        F.reverse(F.transform(F.map_keys("record"), lambda key: F.lower(key))).alias(
            "keys"
        ),
        F.reverse(F.map_values("record")).alias("values"),
    )
    # Without the generator, a downstream filter or join would duplicate the parse expression for each field reference.
    parsed_df = lines_df.withColumn("record", record).select(
        *passthrough_cols, F.inline(F.array(entries))
    )

    def find_key_position(name: str) -> Column:
        candidate_keys = dict.fromkeys(key.lower() for key in keys_by_column[name])
        return F.coalesce(
            *[
                F.nullif(F.array_position("keys", key), F.lit(0))
                for key in candidate_keys
            ]
        ).cast("int")

    for name in required_cols:
        if (
            parsed_df.where(find_key_position(name).isNotNull()).isEmpty()
            and not lines_df.isEmpty()
        ):
            raise SchemaError(f"Required columns are missing: {name}.")
    fields_df = parsed_df.select(
        *passthrough_cols,
        *[
            F.try_element_at("values", find_key_position(name)).alias(name)
            for name in keys_by_column
        ],
    )
    return fields_df.select(
        *passthrough_cols, *[format_value(name).alias(name) for name in keys_by_column]
    )


def scan_json_auto(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON with a single inferred schema. Each file may contain an array, a single object, or JSON Lines.

    The layout is detected from the start of each file. Arrays of any size are split across tasks, as JSON Lines are.
    """
    files_df = _list_input_files(spark, path)
    if pieces.detect_layouts(files_df, JSON).where(F.col("layout") != LINES).isEmpty():
        return spark.read.json(path)
    records_df = json_records(pieces.read_files(files_df, JSON, ["path"]))
    schema = _parse_records(spark.read, "json", records_df.select("text")).schema
    partition_cols = [
        name
        for name in records_df.schema["folders"].dataType.names[1:]
        if name not in schema.names
    ]
    parsed_fields = F.inline(F.array(F.from_json("text", schema)))
    return records_df.select(
        parsed_fields, *(F.col("folders")[name].alias(name) for name in partition_cols)
    )


def list_landed_dates(spark: SparkSession, folder: str) -> list[str]:
    """The dates of the ``ingest_date=D`` folders inside ``folder``, oldest first."""
    return list_partition_values(spark, folder, "ingest_date")


def scan_parquet(
    spark: SparkSession, folder: str, ingest_date: Day | None = None
) -> DataFrame:
    """Read the Parquet extract for ``ingest_date``, or all extracts as one table with a merged schema.

    When a date is given, no other partition is scanned. Schemas may also differ between files in one partition.
    """
    if ingest_date is None:
        if not (table := DatePartitionedTable(spark, folder)).dates:
            raise FileNotFoundError(f"No extract was landed in {folder}.")
        return table.read()
    partition_path = date_partition_path(folder, "ingest_date", ingest_date)
    if (schema := infer_merged_schema(spark, partition_path)) is None:
        return DatePartitionedTable(spark, folder, only=[iso_day(ingest_date)]).read()
    return spark.read.schema(schema).option("basePath", folder).parquet(partition_path)


def get_latest_date(spark: SparkSession, folder: str, as_of_date: Day) -> str | None:
    """Return the latest ingest date on or before ``as_of_date``, or None if there is none."""
    return max(
        (
            ingest_date
            for ingest_date in list_landed_dates(spark, folder)
            if ingest_date <= iso_day(as_of_date)
        ),
        default=None,
    )


def scan_snapshot_as_of(
    spark: SparkSession, folder: str, as_of_date: Day, schema: StructType | None = None
) -> DataFrame:
    """Read the latest extract on or before ``as_of_date``, or return an empty DataFrame if there is none."""
    latest_date = get_latest_date(spark, folder, as_of_date)
    if latest_date is not None:
        return scan_parquet(spark, folder, latest_date)
    if schema is None:
        dates = list_landed_dates(spark, folder)
        schema = (
            scan_parquet(spark, folder, dates[0]).schema
            if dates
            else StructType().add("ingest_date", DateType())
        )
    return create_empty_df(spark, schema)
