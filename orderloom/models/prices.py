"""Estimate each product's typical unit price and a global monthly price index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    max_by,
    median,
)

from orderloom.functions.dates import month_number
from orderloom.functions.numbers import coalesce_zero
from orderloom.operators.histograms import cumulative_histogram, percentile
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import checkpoint, materialise_to_parquet

# Prices are binned on a log scale in 0.5% increments, so a few thousand bins cover the full range.
PRICE_BIN_WIDTH = 0.005


@dataclass(frozen=True)
class PriceModel:
    """Models unit price as the product's median price times the month's median price index.

    Medians are robust to discounts and misplaced decimal points. They are computed from histograms
    of price bins, so no task has to hold all of a product's orders in memory.
    """

    products: DataFrame
    months: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> "PriceModel":
        """Fit the model on orders with a positive amount."""
        price_bin = floor(log(col("amount") / _units()) / PRICE_BIN_WIDTH + 0.5).alias(
            "step"
        )
        priced_orders = orders.where(col("amount") > 0)
        bin_counts = checkpoint(
            priced_orders.groupBy(
                "product_name", month_number("order_date").alias("month"), price_bin
            ).count()
        )
        products = materialise_to_parquet(
            _median_price_bins(bin_counts, "product_name", "price_step")
        )
        residuals = lookup_join(bin_counts, products, ["product_name"]).withColumn(
            "step", col("step") - col("price_step")
        )
        return cls(
            products,
            materialise_to_parquet(
                _median_price_bins(residuals, "month", "index_step")
            ),
        )

    def with_usual_amount(self, orders: DataFrame) -> DataFrame:
        """Add the expected amount as `usual_amount`, which is null only if the training set was empty.

        Unseen products fall back to the median product price, and unseen months to the latest index.
        """
        median_price_bin = self.products.agg(median("price_step")).scalar()
        latest_index = self.months.agg(max_by("index_step", "month")).scalar()
        with_month = orders.withColumn("month", month_number("order_date"))
        joined = lookup_join(
            lookup_join(with_month, self.products, ["product_name"], "left"),
            self.months,
            ["month"],
            "left",
        )
        price_bin = coalesce("price_step", median_price_bin) + coalesce_zero(
            coalesce("index_step", latest_index)
        )
        return joined.select(
            *orders.columns,
            (exp(price_bin * PRICE_BIN_WIDTH) * _units()).alias("usual_amount")
        )


def _units() -> Column:
    return greatest("quantity", lit(1))


def _median_price_bins(
    bin_counts: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    histogram = cumulative_histogram(bin_counts, [key_col], "step", weight="count")
    return histogram.groupBy(key_col).agg(percentile("step", 50).alias(output_col))
