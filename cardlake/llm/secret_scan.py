"""Incremental secret scanning over every version of every file.

Each version's text is a blob, content-addressed by its SHA-256. A ledger records which rule versions have been applied
to each blob and their findings. A run scans only the (blob, rule version) pairs missing from the ledger, so unchanged
files and duplicates are not rescanned with unchanged rules. Findings are then joined back to every row with that blob.
The ledger stores only match positions, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.frames import unique_column_name, map_chunks, with_struct_fields
from cardlake.operators.joins import lookup
from cardlake.session import (
    get_broadcast_threshold,
    create_empty_df,
    estimate_size_bytes,
)
from cardlake.storage import WorkTables, exists

_FINDINGS_SCHEMA = "findings array<struct<rule: long, start: long, end: long>>"
LEDGER_SCHEMA = f"blob binary, rules array<long>, {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A rule reporting leftmost, non-overlapping ``pattern`` matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so any edit that could affect the findings produces a new version."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Credential assignments, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Adds private key blocks, signed JSON Web Tokens, and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]++@"),
)


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per scan of a ``blob``, with the versions of the ``rules`` applied and ``findings``."""
    if not exists(spark, ledger_path):
        return create_empty_df(spark, LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _collect_distinct_by_blob(ledger: DataFrame, column: str) -> DataFrame:
    """Merge and deduplicate the ``column`` arrays per blob, since two runs may have recorded the same scan."""
    return ledger.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list(column))).alias(column)
    )


def _scan_pending_blobs(
    versions: DataFrame, pending: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan the ``pending`` blobs and return their ledger rows.

    Duplicates are combined before the shuffle. If ``pending`` is small enough to broadcast, blobs that were already
    scanned are also filtered out before the shuffle.
    """
    compiled_rules = {
        rule.version: (re.compile(rule.pattern, re.ASCII), rule) for rule in rules
    }

    def scan_text(text: str, rule_versions: list[int]) -> list[tuple]:
        return [
            (version, *match.span())
            for version, (pattern, rule) in zip(
                rule_versions, map(compiled_rules.get, rule_versions), strict=True
            )
            for match in pattern.finditer(text)
            if len(match[rule.group] or "") >= rule.min_length
        ]

    def scan_batch(texts: pa.Array, rule_versions: pa.Array) -> dict:
        finding_type = pa.struct(
            {"rule": pa.int64(), "start": pa.int64(), "end": pa.int64()}
        )
        return {
            "findings": pa.array(
                list(map(scan_text, texts.to_pylist(), rule_versions.to_pylist())),
                pa.list_(finding_type),
            )
        }

    blobs = versions.select(
        _content_hash(F.col("text")).alias("blob"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    if estimate_size_bytes(pending) <= get_broadcast_threshold(versions.sparkSession):
        blobs = blobs.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
    to_scan = (
        blobs.groupBy("blob").agg(F.first("text").alias("text")).join(pending, "blob")
    )
    return with_struct_fields(
        to_scan,
        map_chunks(
            lambda: scan_batch, _FINDINGS_SCHEMA, F.make_valid_utf8("text"), "rules"
        ),
    ).drop("text")


def scan_secrets(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return ``versions`` with ``text`` replaced by the detected ``spans``, and append new scans to the ledger.

    Each span covers the whole match and has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are
    sorted by start, then by rule order. An interrupted run either leaves the ledger unchanged or adds completed scans
    that the next run can reuse.

    Null text is treated as empty, and long texts are not truncated. All other columns, such as path and commit, are
    preserved unless named ``spans``, including null and duplicate values. Empty input produces empty output.
    """
    spark = versions.sparkSession
    blob_col = unique_column_name(versions, "_blob")
    active_rules = F.lit([rule.version for rule in rules]).cast("array<long>")
    with WorkTables(spark, "secrets") as work:
        hashed_versions = work.table(
            versions.withColumn(blob_col, _content_hash(F.col("text"))).drop(
                "text", "spans"
            )
        )
        blobs = hashed_versions.select(F.col(blob_col).alias("blob")).distinct()
        applied_rules = blobs.join(
            _collect_distinct_by_blob(read_ledger(spark, ledger_path), "rules"),
            "blob",
            "left",
        )
        missing_rules = applied_rules.select(
            "blob",
            F.coalesce(F.array_except(active_rules, "rules"), active_rules).alias(
                "rules"
            ),
        )
        pending = work.table(missing_rules.where(F.size("rules") > 0))
        if not pending.isEmpty():
            _scan_pending_blobs(versions, pending, rules).write.parquet(
                ledger_path, mode="append"
            )

        def to_sort_key(finding: Column) -> Column:
            rule_position = F.array_position(active_rules, finding["rule"]).cast("int")
            return F.struct(
                finding["start"].alias("start"),
                rule_position.alias("rule"),
                finding["end"].alias("end"),
            )

        def to_span(finding: Column) -> Column:
            kind = F.element_at(F.lit([rule.kind for rule in rules]), finding["rule"])
            return F.struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        ledger = read_ledger(spark, ledger_path).where(F.size("findings") > 0)
        active_findings = F.filter(
            "findings", lambda finding: F.array_contains(active_rules, finding["rule"])
        )
        spans = F.transform(
            F.array_sort(F.transform(active_findings, to_sort_key)), to_span
        )
        blob_spans = work.table(
            _collect_distinct_by_blob(ledger, "findings").select(
                F.col("blob").alias(blob_col), spans.alias("spans")
            )
        )
        return work.result(
            lookup(hashed_versions, blob_spans, [blob_col])
            .drop(blob_col)
            .withColumn("spans", F.coalesce("spans", F.array()))
        )
