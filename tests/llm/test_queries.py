"""Check reports against their reference SQL, where available, and test the contract shared by all document operators."""

import duckdb
import pytest
from pyspark.sql.functions import lit

from orderloom import crosscheck
from orderloom.llm import queries
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.packing import pack_sequences
from orderloom.llm.sharding import assign_shards
from orderloom.llm.substring_dedup import remove_repeated_substrings
from orderloom.llm.toxicity import fit_model, score_toxicity
from tests.comparing import assert_same_table, values
from tests.llm.corpus import documents

OPERATORS = {
    "score": lambda df: score_toxicity(
        df, fit_model(df, df.select("doc_id", lit(0).alias("toxic")))
    ),
    "shard": assign_shards,
    "n_hit": lambda df: find_contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "component_id": lambda df: JaccardJoin.of(df).components(),
    "n_links": lambda df: JaccardJoin.of(df).link_counts(),
    "n_dropped": lambda df: drop_repeated_lines(df, batches=1),
    "n_removed": remove_repeated_substrings,
}
INTERNAL_COLUMN_NAMES = [
    "others",
    "row_key",
    "hash",
    "size",
    "count",
    "lines",
    "found",
    "first",
    "group",
    "c2",
    "a.b",
]


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "near_duplicate_components",
        "repeated_lines",
        "nearest_embeddings",
    ],
)
def test_report_matches_reference_sql(spark, shop, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{shop}/{table}.parquet").create_view(table)
        expected = connection.sql(crosscheck.build_query(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, shop).toArrow(), expected)


@pytest.mark.parametrize("result", OPERATORS)
def test_extra_columns_pass_through_unless_they_collide_with_output_columns(
    spark, result
):
    extra_columns = [*INTERNAL_COLUMN_NAMES, result.upper()]
    docs_df = documents(spark, [(1, "a text"), (2, None)]).select(
        "*", *[lit(name).alias(name) for name in extra_columns]
    )
    output_df = OPERATORS[result](docs_df)
    assert [name for name in output_df.columns if name.lower() == result] == [result]
    assert sorted(
        tuple(row)[: len(extra_columns) + 1] for row in output_df.collect()
    ) == [
        (1, "a text", *INTERNAL_COLUMN_NAMES),
        (2, None, *INTERNAL_COLUMN_NAMES),
    ]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    assert values(OPERATORS[result](documents(spark, [])), result) == []


def test_packing_ignores_extra_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "a text")]).withColumns(
        {name: lit("x") for name in ("size", "piece", "count")}
    )
    assert values(pack_sequences(docs_df).drop("text_hash")) == [
        (1, 0, 0, 2, 0, 512, 0)
    ]
    assert pack_sequences(documents(spark, [])).isEmpty()
