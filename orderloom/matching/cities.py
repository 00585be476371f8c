"""Map misspelled city names to their canonical spelling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    element_at,
    inline,
    monotonically_increasing_id,
    posexplode_outer,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.functions.orders import UNKNOWN
from orderloom.functions.spelling import deletion_keys
from orderloom.operators.graphs import resolve_pointer_chains
from orderloom.operators.joins import lookup_join
from orderloom.sources import inputs
from orderloom.sources.scratch import checkpoint


def city_spelling_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each city name to its most common spelling so that typos do not split a city's metrics."""
    return resolve_canonical_cities(inputs.order_history(spark, source_dir))


def resolve_canonical_cities(orders: DataFrame) -> DataFrame:
    """Return each spelling with its canonical city name and the number of hops to reach it.

    Each spelling points to its most frequent neighbour at Levenshtein distance 1, provided that
    neighbour is more frequent. 'Unknown' and the empty string are excluded from matching.
    """
    counts = orders.groupBy("city").agg(count("*").alias("row_count"))
    # Assign node IDs in priority order so that the preferred spelling has the lowest ID.
    ordered = counts.orderBy(desc("row_count"), "city")
    spellings = checkpoint(ordered.withColumn("node", monotonically_increasing_id()))
    paths = resolve_pointer_chains(
        _find_best_neighbours(spellings.where(~col("city").isin("", UNKNOWN)))
    )
    canonical_names = lookup_join(
        paths,
        spellings.select(col("node").alias("target"), col("city").alias("usual")),
        ["target"],
    )
    return spellings.join(canonical_names, "node", "left").select(
        "city",
        "row_count",
        coalesce("usual", "city").alias("canonical_city"),
        coalesce_zero("hops").alias("hops"),
    )


def _find_best_neighbours(spellings: DataFrame) -> DataFrame:
    """Return each `node` that has a more frequent neighbour, with the top-ranked neighbour as `target`.

    Each spelling is expanded into patterns by substituting or inserting a wildcard at every position.
    Two spellings are neighbours if and only if they share a pattern. A pattern matches at most one
    spelling per possible character and only the top-ranked one is needed, which avoids a self-join.
    """
    keyed = spellings.withColumn("keys", deletion_keys(col("city"))).withColumn(
        "whole", element_at("keys", -1)
    )
    exploded = keyed.select(
        "node", "row_count", "whole", posexplode_outer("keys").alias("at", "cut")
    )
    # A pattern is identified by the wildcard position and the remaining characters.
    patterns = exploded.select("node", "row_count", "at", inline(array("cut", "whole")))
    pattern_window = Window.partitionBy("high", "low", "at")
    candidates = patterns.withColumns(
        {
            "best": F.min("node").over(pattern_window),
            "best_count": F.max("row_count").over(pattern_window),
        }
    )
    return (
        candidates.where(col("best_count") > col("row_count"))
        .groupBy("node")
        .agg(F.min("best").alias("target"))
    )
