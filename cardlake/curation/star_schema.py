"""A star schema in the warehouse catalog, with a transaction fact table and user, card and merchant dimensions.

Surrogate keys never change once assigned. A late-arriving dimension member gets a placeholder row until its record is
loaded. Each load swaps in a complete new version of every dimension before writing any facts, so referential integrity
holds even if the load is interrupted. Loads are idempotent: a rerun neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.ingest.loads import NAMESPACE
from cardlake.operators.joins import lookup
from cardlake.operators.numbering import add_sequential_id
from cardlake.operators.shape import named
from cardlake.plans.cards import CARD_KEY
from cardlake.session import run_concurrently
from cardlake.sources.warehouse import CatalogWarehouse
from cardlake.storage import materialize, releasing_work_tables


class Dimension(NamedTuple):
    table: str
    key: str
    identifiers: Sequence[str]


FACT_TABLE = "fact_transactions"
DIMENSIONS = USER, CARD, MERCHANT = (
    Dimension("dim_user", "user_key", ("user_id",)),
    Dimension("dim_card", "card_key", CARD_KEY),
    Dimension("dim_merchant", "merchant_key", ("merchant_name",)),
)


class StarSchema:
    def __init__(
        self, warehouse: CatalogWarehouse, namespace: str = NAMESPACE, prefix: str = ""
    ):
        self.warehouse = warehouse
        self.namespace = namespace
        self.prefix = prefix

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(f"{self.namespace}.{self.prefix}{name}")

    def _cards_with_users(
        self,
        user_columns: Sequence[Column | str] = (),
        card_columns: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Pre-join the card and user dimensions on ``user_id``, which saves one shuffle of the fact table."""
        users = self.table(USER.table).select(
            USER.key, *USER.identifiers, *user_columns
        )
        cards = self.table(CARD.table).select(
            CARD.key, *CARD.identifiers, *card_columns
        )
        # Materialize to get accurate size statistics, so a small result is broadcast.
        return materialize(
            lookup(cards, users, USER.identifiers, "inner"), "cards-with-users"
        )

    @releasing_work_tables()
    def update(
        self, dimension: Dimension, transactions: DataFrame, source_df: DataFrame | None
    ) -> None:
        """Upsert ``source_df`` (one row per natural key) and add missing members referenced by ``transactions``."""
        natural_key = list(dimension.identifiers)
        surrogate_key = dimension.key
        table_name = self.prefix + dimension.table
        referenced_df = transactions.select(natural_key).distinct()
        source_df = referenced_df if source_df is None else source_df
        source_df = materialize(
            source_df.withColumn("placeholder", F.lit(False)), "delivered"
        )
        existing_df = source_df.limit(0).withColumn(
            surrogate_key, F.lit(None).cast("long")
        )
        if self.warehouse.has_table(self.namespace, table_name):
            existing_df = self.table(dimension.table)

        missing_df = (
            referenced_df.union(source_df.select(natural_key))
            .distinct()
            .join(existing_df, natural_key, "left_anti")
        )
        next_key = 1 + (existing_df.agg(F.max(surrogate_key)).first()[0] or 0)
        new_df = add_sequential_id(missing_df, surrogate_key, natural_key).withColumn(
            surrogate_key, F.col(surrogate_key) + next_key
        )
        members_df = existing_df.unionByName(
            new_df.withColumn("placeholder", F.lit(True)), allowMissingColumns=True
        )
        updated_df = members_df.select(surrogate_key, *natural_key).join(
            source_df, natural_key
        )
        merged_df = updated_df.unionByName(
            members_df.join(source_df, natural_key, "left_anti")
        )
        self.warehouse.switch_table(merged_df, self.namespace, table_name)

    @releasing_work_tables()
    def load(
        self, load_no: int, transactions: DataFrame, users: DataFrame, cards: DataFrame
    ) -> dict[str, int]:
        """Load standardized rows and return each table's row count. Reusing a ``load_no`` overwrites its facts."""
        facts = transactions = materialize(transactions, "facts")
        dim_sources = zip(DIMENSIONS, (users, cards, None), strict=True)
        run_concurrently(
            facts.sparkSession,
            *(partial(self.update, dim, facts, df) for dim, df in dim_sources),
        )
        merchants = self.table(MERCHANT.table).select(
            MERCHANT.key, *MERCHANT.identifiers
        )
        for dim_df, natural_key in (
            (merchants, MERCHANT.identifiers),
            (self._cards_with_users(), CARD.identifiers),
        ):
            facts = lookup(facts, dim_df, natural_key, "inner", sized_by=transactions)
        fact_cols = transactions.drop(
            *(name for dimension in DIMENSIONS for name in dimension.identifiers)
        ).columns
        facts = facts.select(
            *map(named, fact_cols), *(dimension.key for dimension in DIMENSIONS)
        )
        self.warehouse.switch_partition(
            facts, self.namespace, self.prefix + FACT_TABLE, "load_no", load_no
        )
        return {
            name: self.table(name).count()
            for name in (FACT_TABLE, *(dimension.table for dimension in DIMENSIONS))
        }

    def read(
        self, user_columns: Sequence[str] = (), card_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the facts joined to their dimensions' natural keys, placeholder flags and requested columns."""
        card_user_df = self._cards_with_users(
            [*user_columns, F.col("placeholder").alias("user_placeholder")],
            [*card_columns, F.col("placeholder").alias("card_placeholder")],
        )
        facts = self.table(FACT_TABLE)
        merchants = self.table(MERCHANT.table).select(MERCHANT.key, "merchant_name")
        dim_cols = (
            "user_id",
            *user_columns,
            "user_placeholder",
            "card_id",
            *card_columns,
            "card_placeholder",
        )
        joined_df = lookup(
            facts,
            card_user_df.select(USER.key, CARD.key, *dim_cols),
            [USER.key, CARD.key],
            "inner",
        )
        return lookup(joined_df, merchants, [MERCHANT.key], "inner", sized_by=facts)
