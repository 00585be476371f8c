"""Bloom filter splits preserve all rows and keep unaffected rows out of shuffles. All contact details are synthetic."""

import pytest
from pyspark.sql.functions import col, xxhash64

from orderloom.operators.duplicates import split_duplicate_candidates
from orderloom.operators.sieve import NUM_WORDS, BloomFilter
from orderloom.schemas import ORDER_COLUMNS, ORDER_KEY
from orderloom.silver.orders import cleanse, cleanse_with_prefilter
from tests.comparing import values
from tests.rows import bronze_df, make_df, raw_order


@pytest.mark.parametrize(
    ("words", "most_caught"), [(NUM_WORDS, 300), (64, 400), (1, 3000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_caught
):
    bloom_filter = BloomFilter(spark.range(0, 3000, 10).select(xxhash64("id")), words)
    matched, unmatched = (
        values(df, "id") for df in bloom_filter.split(spark.range(3000), xxhash64("id"))
    )
    assert sorted(matched + unmatched) == list(range(3000))
    assert set(matched) >= set(range(0, 3000, 10)) and len(matched) <= most_caught


def test_bloom_filter_matches_on_any_hash_and_ignores_nulls():
    df = make_df("a long, b long", [(-7, 1), (None, -7), (None, 1), (None, None)])
    matched, unmatched = BloomFilter(make_df("hash long", [(-7,), (None,)])).split(
        df, col("a"), col("b")
    )
    assert values(matched) == [(None, -7), (-7, 1)]
    assert values(unmatched) == [(None, None), (None, 1)]


def test_prefilter_selects_only_duplicates_and_preserves_cleansing_result():
    raw = bronze_df(
        *[raw_order("A", amount=amount) for amount in (7, 5, 5)],
        raw_order("B", customer_id=None, amount=1, email="none"),
        raw_order("B", customer_id=None, amount=2),
        raw_order("C"),
        raw_order("C", order_date="2025/01/15"),
        raw_order("D", phone=None),
    )
    candidates_df, unique_df = split_duplicate_candidates(raw, ORDER_KEY)
    assert values(candidates_df, "order_id") == list("AAABB") and values(
        unique_df, "order_id"
    ) == list("CCD")
    assert values(cleanse_with_prefilter(raw), *ORDER_COLUMNS) == values(
        cleanse(raw), *ORDER_COLUMNS
    )
