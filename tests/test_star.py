"""Star schema tests: stable surrogate keys, idempotent loads, and facts that reconcile with the source orders."""

import pytest

from orderloom import crosscheck
from orderloom.gold.star import (
    DIMENSIONS,
    MEASURES,
    ReferentialIntegrityError,
    StarSchema,
    gold_star_schema,
)
from tests.comparing import assert_same_table, run_sql
from tests.rows import silver_df, silver_order


def test_incremental_loads_are_idempotent_with_stable_surrogate_keys(
    spark, warehouse, odd_shop
):
    facts = gold_star_schema(spark, odd_shop, warehouse.location).toArrow()
    columns = ", ".join(["order_id", "order_date", *DIMENSIONS.values(), *MEASURES])
    expected_sql = f"""
        SELECT 1 AS load_no, {columns} FROM order_history
        UNION ALL SELECT 2, {columns} FROM ({crosscheck.build_query("silver_orders")}) AS offered
        WHERE NOT EXISTS (
            FROM order_history AS stored
            WHERE stored.order_id = offered.order_id AND stored.order_date = offered.order_date
                AND stored.customer_id IS NOT DISTINCT FROM offered.customer_id)"""
    assert_same_table(
        facts.drop_columns(list(DIMENSIONS)), run_sql(expected_sql, odd_shop)
    )
    for key_col, value_col in DIMENSIONS.items():
        refs = set(
            zip(*(facts[name].to_pylist() for name in ("load_no", key_col, value_col)))
        )
        pairs, first_load_keys = {ref[1:] for ref in refs}, {
            key for load_no, key, _ in refs if load_no == 1
        }
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
        assert all(key == 0 if value is None else key > 0 for key, value in pairs)
        assert all(
            key in (0, *first_load_keys) or key > max(first_load_keys)
            for key, _ in pairs
        )

    star = StarSchema(warehouse)
    star.load(silver_df(silver_order(city="Never loaded")), load_no=2)
    assert star.facts.version() == star.dimensions["city_key"].version() == 2
    city_dim = star.dimensions["city_key"]
    city_dim.append(city_dim.read().where("city_key = 1"))
    with pytest.raises(ReferentialIntegrityError, match="city_key 1"):
        star.check()
