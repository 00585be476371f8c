"""Star schema for reporting tools: an orders fact table with four dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit, when

from orderloom.functions.numbers import coalesce_zero
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.joins import is_hot_key, anti_join, lookup_join
from orderloom.operators.ordered import OrderedGroups
from orderloom.schemas import ORDER_KEY
from orderloom.silver.orders import cleanse
from orderloom.sources import inputs
from orderloom.sources.literals import literal_dataframe
from orderloom.sources.scratch import materialise_to_parquet
from orderloom.sources.warehouse import GOLD, Warehouse

# Maps each dimension's surrogate key to its natural key column in silver.
DIMENSIONS = {
    "customer_key": "customer_id",
    "product_key": "product_name",
    "city_key": "city",
    "payment_key": "payment_method",
}
MEASURES = ("status", "is_refund", "quantity", "amount", "delivery_date")
NULL_KEY = 0


class ReferentialIntegrityError(ValueError):
    """Raised when a fact's foreign key does not match exactly one dimension row."""


def gold_star_schema(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order history, then the export's new orders, into a star schema and return the denormalised facts."""
    history = inputs.validated_order_history(spark, source_dir)
    export = inputs.validated_raw_orders(spark, source_dir)
    star = StarSchema(Warehouse(spark, output_dir))
    star.load(history, load_no=1)
    star.load(
        materialise_to_parquet(
            anti_join(cleanse(export), history.select(*ORDER_KEY).distinct())
        ),
        load_no=2,
    )
    star.check()
    return star.read()


class StarSchema:
    """Append-only fact and dimension tables with stable surrogate keys."""

    def __init__(self, warehouse: Warehouse):
        self.facts = warehouse.table(GOLD, "fact_orders")
        self.dimensions = {
            key: warehouse.table(GOLD, f"dim_{key.removesuffix('_key')}")
            for key in DIMENSIONS
        }

    def load(self, orders: DataFrame, load_no: int) -> None:
        """Append one fact per silver row, unless this or a later `load_no` has already been committed.

        Dimensions are written first, so readers never see an orphaned fact, even after an interrupted load.
        """
        if self.facts.notes().get("load_no", 0) >= load_no:
            return
        run_concurrently(
            orders.sparkSession,
            *[partial(self._extend, key, orders) for key in DIMENSIONS],
        )
        keyed_df = orders
        for key, column in DIMENSIONS.items():
            keyed_df = lookup_join(
                keyed_df,
                self.dimensions[key].read(),
                [column],
                "left",
                is_hot_key(orders, column),
            )
        facts = keyed_df.select(
            lit(load_no).alias("load_no"),
            "order_id",
            "order_date",
            *DIMENSIONS,
            *MEASURES,
        )
        self.facts.append(facts, load_no=load_no)

    def check(self) -> None:
        """Raise `ReferentialIntegrityError` unless every foreign key matches exactly one dimension row."""

        def check_foreign_key(key: str) -> None:
            rows_per_key = self.dimensions[key].read().groupBy(key).count()
            fact_keys = self.facts.read().select(key).distinct()
            if violation := anti_join(
                fact_keys, rows_per_key.where(col("count") == 1).select(key)
            ).first():
                raise ReferentialIntegrityError(
                    f"{key} {violation[key]} does not find exactly one row"
                )

        run_concurrently(
            self.facts.spark, *[partial(check_foreign_key, key) for key in DIMENSIONS]
        )

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions, with both surrogate and natural keys."""
        facts = joined_df = self.facts.read()
        for key in DIMENSIONS:
            joined_df = lookup_join(
                joined_df,
                self.dimensions[key].read(),
                [key],
                "left",
                is_hot_key(facts, key),
            )
        dimension_cols = [name for pair in DIMENSIONS.items() for name in pair]
        return joined_df.select(
            "load_no", "order_id", "order_date", *dimension_cols, *MEASURES
        )

    def _extend(self, key: str, orders: DataFrame) -> None:
        """Append new dimension values, assigning surrogate keys in sort order after the current maximum."""
        table = self.dimensions[key]
        column = DIMENSIONS[key]
        existing_df = (
            table.read()
            if table.exists()
            else literal_dataframe(table.spark, [], f"{key} long, {column} string")
        )
        new_df = anti_join(orders.select(column).distinct(), existing_df.select(column))
        numbered_df = (
            OrderedGroups.of(new_df, [], [asc_nulls_last(column)])
            .row_number("place")
            .rows()
        )
        next_key = coalesce_zero(existing_df.agg(F.max(key)).scalar()) + col("place")
        table.append(
            numbered_df.select(
                when(isnull(column), NULL_KEY).otherwise(next_key).alias(key), column
            )
        )
