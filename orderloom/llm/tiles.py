"""A salted join for keys that may be heavily skewed on both sides.

Adaptive query execution splits skewed joins by byte size, but the cost of a hot key is the product of
its row counts on the two sides. Its rows are therefore salted into a grid of tiles, each with a bounded
number of rows from either side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderloom.llm.documents import materialise
from orderloom.operators.joins import lookup_join

TILE_ROWS = 4096


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    id_cols: tuple[str, str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the same rows as `left.join(right, join_keys)`, salting skewed keys on both sides.

    `id_cols` names a column on each side that distinguishes rows with the same key. Each left row is hashed
    to one row of its key's grid and each right row to one column, so every pair is joined exactly once.
    A side is replicated only if the other has more than `tile_rows` rows for the key.
    """
    tagged_keys = left.select(*join_keys, lit(True).alias("_left")).union(
        right.select(*join_keys, lit(False))
    )

    def count_salt_buckets(side_filter: Column) -> Column:
        return ceil(count_if(side_filter) / tile_rows)

    grid_sizes = tagged_keys.groupBy(*join_keys).agg(
        count_salt_buckets(col("_left")).alias("_rows"),
        count_salt_buckets(~col("_left")).alias("_columns"),
    )
    grid_sizes = materialise(grid_sizes.where("_rows * _columns > 1"))
    if grid_sizes.isEmpty():
        return left.join(right, list(join_keys))

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_grid_size = lookup_join(df, grid_sizes, join_keys, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid_size.withColumn(
            salt_col, pmod(xxhash64(id_col), col(salt_col))
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    left = salt_and_replicate(left, id_cols[0], "_rows", "_columns")
    right = salt_and_replicate(right, id_cols[1], "_columns", "_rows")
    return left.join(right, [*join_keys, "_rows", "_columns"]).drop("_rows", "_columns")
