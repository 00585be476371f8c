"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, floor, lit

from orderloom.operators.concurrent import run_concurrently
from orderloom.sources.files import StoragePath
from orderloom.sources.scratch import get_checkpoint_dir, materialise_to_parquet
from orderloom.sources.tables import Partitioning
from tests.comparing import values

BY_TENS = Partitioning("tens", lambda: floor(col("id") / 10))


@pytest.fixture(params=[None, BY_TENS], ids=["flat", "partitioned"])
def table(request, warehouse):
    return warehouse.table("silver", "numbers", request.param)


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_rows_and_metadata(spark, table):
    table.replace(spark.range(2), origin="first")
    failing_df = spark.range(30).where(
        assert_true(col("id") < 29, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, origin="second")
    assert (values(table.read(), "id"), table.notes()) == ([0, 1], {"origin": "first"})


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [10, 11])
    assert table.retired_folders() == old_folders


def test_active_folders_are_never_listed_as_retired(spark, warehouse, table):
    table.replace(spark.range(20))
    assert warehouse.table("silver", "numbers").retired_folders() == []
    assert warehouse.table("silver", "numbers", BY_TENS).retired_folders() == []


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).withColumn("extra", lit(1)))


def test_compaction_preserves_rows_and_metadata(spark, table):
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), batch=batch_id)
    table.compact(most_folders=2)
    assert (values(table.read(), "id"), table.notes(), len(table.folders())) == (
        [0, 1, 2],
        {"batch": 2},
        1,
    )


def test_replace_partitions_overwrites_or_clears_specified_partitions(spark, warehouse):
    table = warehouse.table("silver", "numbers", BY_TENS)
    table.replace(spark.range(5, 30, 10))
    table.replace_partitions(spark.range(11, 12), ["1", "2"])
    assert values(table.read(), "id") == [5, 11]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = StoragePath(spark, str(tmp_path / "commit.json"))
    path.publish_text("först")
    with pytest.raises(FileExistsError):
        path.publish_text("second")
    assert path.read_text() == "först"


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    (file,) = materialise_to_parquet(spark.range(1).coalesce(1)).inputFiles()
    assert (
        Path(file.removeprefix("file:"))
        .resolve()
        .is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    )


def test_cluster_requires_configured_checkpoint_dir():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_spark)


def test_concurrent_readers_see_same_table_version(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    for version in (1, 2, 3):
        table.append(spark.range(1))
        assert run_concurrently(spark, *[table.version] * 12) == [version] * 12
