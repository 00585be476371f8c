"""Queries that run the operators on whole input tables, each a `<name>.parquet` file or directory in `source_dir`.

For operators that rewrite text, the query reports the output's SHA-256 so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from orderloom.llm import toxicity
from orderloom.llm.chat import format_conversations, compute_round_trip_digests
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.max_score import quantise_embeddings, search_top_k
from orderloom.llm.packing import pack_sequences
from orderloom.llm.sharding import assign_shards
from orderloom.llm.substring_dedup import remove_repeated_substrings

NUM_FOLDS = 5


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels of documents outside the holdout set."""
    return read_table(spark, source_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    docs = read_table(spark, source_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_model(docs, read_training_labels(spark, source_dir))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 64 MiB."""
    return assign_shards(read_table(spark, source_dir, "documents")).select(
        "doc_id", "shard", "depth", "n_bytes"
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the placement of each document, or piece of an oversized one, in sequences of 512 to 8,192 words."""
    return pack_sequences(read_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    join = JaccardJoin.of(read_table(spark, source_dir, "documents"))
    return join.components().select("doc_id", "n_shingles", "component_id")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they also appear in at least two others."""
    cleaned = drop_repeated_lines(read_table(spark, source_dir, "documents"))
    cleaned_text = coalesce("text", lit(""))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(cleaned_text, 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document is covered by 200-byte substrings that are duplicated in the corpus."""
    cleaned = remove_repeated_substrings(read_table(spark, source_dir, "documents"))
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, source_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """For each embedding whose id is a multiple of `query_every`, find the top `k` others by inner product."""
    vectors = quantise_embeddings(read_table(spark, source_dir, "embeddings"))
    neighbours = search_top_k(
        vectors.where(col("id") % query_every == 0), vectors, k, skip_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def conversation_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a digest of each conversation after formatting it for training and parsing it back."""
    return compute_round_trip_digests(
        format_conversations(read_table(spark, source_dir, "conversations"))
    )
