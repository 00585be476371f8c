"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the full output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names.
Null or empty text passes every filter and is packed as a zero-token segment. Duplicate rows that contain
words are treated as near-duplicates, and one is retained. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.documents import (
    nest_extra_columns,
    materialise,
    unnest_extra_columns,
)
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.packing import pack_sequences
from orderloom.llm.queries import read_table, read_training_labels
from orderloom.llm.toxicity import drop_toxic, fit_model


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = fit_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in one, and recompute `n_chars`.

    A document is dropped only if removing lines leaves it empty or whitespace-only.
    """
    is_emptied = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    cleaned = unnest_extra_columns(
        drop_repeated_lines(nest_extra_columns(docs)).where(~is_emptied), docs
    )
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each cluster."""
    return JaccardJoin.of(docs).deduplicated()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a position in a packed training sequence."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
