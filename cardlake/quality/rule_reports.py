"""Reports on quality rule and deduplication outcomes that the quarantine does not capture."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.dedup import repartition_by_key, top_n_per_key
from cardlake.operators.joins import lookup
from cardlake.operators.rules import is_rejected
from cardlake.operators.shape import trim_strings
from cardlake.plans import TRANSACTIONS, Entity


def find_advisory_warnings(
    raw: DataFrame, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Return accepted records that violate an advisory rule, with the rule codes in ``warnings``."""
    accepted = entity.prepare(raw).where(~entity.rejected)
    return accepted.select(*columns, entity.violations.alias("warnings")).where(
        F.size("warnings") > 0
    )


def dropped_duplicates(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return each record dropped by deduplication, along with the ``src_row`` of the retained record.

    ``identical`` distinguishes an exact duplicate from a conflicting version. ``valid_record_lost`` flags a dropped
    record that would have been accepted when the retained record is rejected.
    """
    cleaned = entity.clean(trim_strings(raw))
    raw_values = F.struct(*[field.raw_name for field in entity.fields])
    records = cleaned.select(
        F.struct(*entity.key).alias("key"),
        "src_row",
        *entity.newest_by,
        raw_values.alias("values"),
        (~entity.rejected).alias("valid"),
    )
    order_by = [*[F.desc_nulls_last(name) for name in entity.newest_by], "src_row"]
    latest_records = top_n_per_key(records, ["key"], order_by, 1, "rank").select(
        "key", F.struct("src_row", "values", "valid").alias("kept")
    )
    duplicates = lookup(
        records,
        latest_records,
        ["key"],
        "inner",
        F.col("src_row") != F.col("kept.src_row"),
    )
    return duplicates.select(
        "src_row",
        F.col("kept.src_row").alias("kept_src_row"),
        F.col("values").eqNullSafe(F.col("kept.values")).alias("identical"),
        (F.col("valid") & ~F.col("kept.valid")).alias("valid_record_lost"),
    )


def sample_for_review(raw: DataFrame, size: int = 20) -> DataFrame:
    """Sample up to ``size`` accepted and ``size`` rejected raw transactions per batch, with sampling weights.

    Rows are selected by a hash of ``src_row``, so the sample does not depend on row order or on other batches.
    """
    outcome = (
        F.when(is_rejected(TRANSACTIONS.rules), "rejected")
        .otherwise("accepted")
        .alias("outcome")
    )
    stratum_keys = ["ingest_date", "outcome"]
    raw_columns = [F.col(f"raw_{name}").alias(name) for name in ("amount", "txn_time")]
    df = TRANSACTIONS.clean(raw).select("src_row", "ingest_date", outcome, *raw_columns)
    df = repartition_by_key(df, ["src_row"]).distinct()
    sample = top_n_per_key(
        df, stratum_keys, [F.sha2(F.col("src_row").cast("string"), 256)], size, "draw"
    )
    stratum_sizes = df.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return sample.join(stratum_sizes, stratum_keys).select(
        *df.columns, "stratum_rows", weight.alias("weight")
    )
