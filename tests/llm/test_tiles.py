from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.llm.tiles import tiled_join
from orderloom.session import SHUFFLE_PARTITIONS_KEY, temporary_setting
from orderloom.sources.literals import literal_dataframe
from tests.comparing import values


def make_join_side(spark, id_column, key_counts):
    rows = [(key, i) for key, count in key_counts.items() for i in range(count)]
    return literal_dataframe(spark, rows, f"key string, {id_column} long").coalesce(2)


@pytest.mark.parametrize("tile_rows", [4, 1000])
def test_matches_plain_inner_join(spark, no_broadcasts, tile_rows):
    left_df = make_join_side(
        spark,
        "a",
        {"both": 30, "left": 30, "right": 1, "small": 2, "alone": 30, None: 9},
    )
    right_df = make_join_side(
        spark, "b", {"both": 17, "left": 1, "right": 30, "small": 3, None: 9}
    )
    right_df = right_df.union(right_df.where("b = 0"))
    joined_df = tiled_join(left_df, right_df, ["key"], ("a", "b"), tile_rows)
    assert Counter(values(joined_df)) == Counter(values(left_df.join(right_df, "key")))


def test_skewed_key_is_spread_across_partitions(spark, no_broadcasts):
    with (
        temporary_setting(spark, SHUFFLE_PARTITIONS_KEY, "16"),
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        joined_df = tiled_join(
            make_join_side(spark, "a", {"hot": 200}),
            make_join_side(spark, "b", {"hot": 200}),
            ["key"],
            ("a", "b"),
            20,
        )
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 200 * 200 and max(partition_sizes) < 200 * 200 / 5
