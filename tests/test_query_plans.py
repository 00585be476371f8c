"""Physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, when

from orderloom.bronze.landing import field_usage, file_yields
from orderloom.gold import marts
from orderloom.gold.refresh import MARTS
from orderloom.models.anomalies import grade_signals
from orderloom.operators.joins import lookup_join
from orderloom.silver.orders import cleanse
from orderloom.sources import inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleansing_shuffles_once_after_filter_and_partial_aggregation(
    spark, shop, plan_of
):
    nodes = re.findall(
        r"Exchange|partial_min|Filter(?= )|Python",
        plan_of(cleanse(inputs.raw_orders(spark, shop))),
    )
    assert nodes == ["Exchange", "partial_min", "Filter"]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_prunes_columns_and_aggregates_before_any_shuffle(
    spark, shop, plan_of, mart
):
    plan = plan_of(mart.build(inputs.order_history(spark, shop)))
    assert not re.search("Join|Cartesian|Python", plan)
    assert re.findall("Exchange|HashAggregate", plan)[-1] == "HashAggregate"
    assert all(
        len(columns.split(",")) <= 7
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    )


def test_sales_filter_is_pushed_down_to_scan(spark, shop, plan_of):
    plan = plan_of(marts.sales_by_day(inputs.order_history(spark, shop)), "formatted")
    assert "EqualTo(status,Delivered)" in re.search("PushedFilters: .*", plan).group()


@pytest.mark.parametrize("report", [field_usage, file_yields])
def test_filters_do_not_reparse_landing_lines(spark, shop, plan_of, report):
    assert not re.search(
        "Filter .*from_(json|csv)", plan_of(report(inputs.landing_lines(spark, shop)))
    )


def test_anomaly_signals_shuffle_orders_once_with_broadcast_disabled(
    spark, shop, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(grade_signals(inputs.order_history(session, shop)), "formatted")
    assert len(re.findall(r"\) Exchange\nInput .*order_id", plan)) == 1


def test_lookup_join_on_own_aggregate_uses_skew_join(spark, plan_of):
    # Lower the thresholds so this small dataset triggers AQE skew handling.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    df = session.range(60_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)
