"""Co-occurrence counts for pairs of items across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup_join
from orderloom.session import shuffle_partitions

ITEMS_PER_CHUNK = 256


def pair_counts(items: DataFrame, items_per_part: int = ITEMS_PER_CHUNK) -> DataFrame:
    """Count the `baskets` containing each pair `item_a` < `item_b`, given distinct (`basket`, `item`) rows.

    Large baskets are split into chunks, and the chunk pairs (tiles) are distributed across tasks.
    Tiles are shuffled rather than individual pairs, which are aggregated map-side as they are generated.
    """
    chunk_count = ceil(count("*") / items_per_part).alias("parts")
    large_baskets = items.groupBy("basket").agg(chunk_count).where(col("parts") > 1)
    with_chunk_count = lookup_join(items, large_baskets, ["basket"], "left").fillna(
        {"parts": 1}
    )
    chunk_id = pmod(xxhash64("item"), col("parts")).alias("part")
    chunks = with_chunk_count.groupBy("basket", "parts", chunk_id).agg(
        collect_list("item").alias("items")
    )

    replicated = chunks.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    keyed_chunks = replicated.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    tile_keys = ["basket", "low", "high"]
    # An explicit partition count stops AQE from coalescing tiles, which are small but expensive to process.
    num_partitions = shuffle_partitions(items.sparkSession)
    tiles = (
        keyed_chunks.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list("items").alias("sides"))
    )

    left_items = get("sides", 0)
    right_items = get("sides", 1)
    exploded = tiles.select("*", posexplode(left_items).alias("place", "one"))
    # In a diagonal tile (a chunk paired with itself), pair each item only with the items after it.
    following_items = F.slice(left_items, col("place") + 2, array_size(left_items))
    items_to_pair = when(col("low") == col("high"), following_items).otherwise(
        right_items
    )
    pairs = exploded.select("one", explode(items_to_pair).alias("two"))
    ordered_pairs = pairs.select(
        least("one", "two").alias("item_a"), greatest("one", "two").alias("item_b")
    )
    return ordered_pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))
