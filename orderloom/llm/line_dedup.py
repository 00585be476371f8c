"""Incrementally deduplicate lines shared by many documents, such as menus and licence notices.

Text is split on line feeds; a null or empty text counts as one empty line. A line's deduplication key is
the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_chars` code points
and occurs in at least `min_docs` documents, its lines are kept only in the one with the largest `doc_id`.
Rows that share an id count as one document, as do all rows with a null id, which sort first.
Keys are compared by a 128-bit hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from orderloom.llm.documents import (
    nest_extra_columns,
    row_key,
    materialise,
    unnest_extra_columns,
)
from orderloom.llm.line_runs import HASH_COLUMNS, LineRunStore
from orderloom.llm.texts import WHITE_SPACE
from orderloom.sources.files import StoragePath
from orderloom.sources.scratch import new_scratch_dir

MIN_CHARS = 20
MIN_DOCS = 3

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIN_DOC_ID = -(1 << 63)


@dataclass(frozen=True)
class LineDeduplicator:
    """Deduplicates lines in a corpus that arrives in batches, persisting its state in `runs`.

    `ingest` and `clean` return the rows with the remaining lines as `text`, plus the original line count
    `n_lines` and `n_dropped`. A null text stays null.
    """

    runs: LineRunStore
    min_chars: int = MIN_CHARS
    min_docs: int = MIN_DOCS

    def ingest(self, name: str, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Ingest new documents in the given number of batches and deduplicate against all lines seen so far.

        Each document must arrive complete and under a single `name`. A name can be reused to retry after a failure.
        """
        lines = materialise(self._long_lines(docs))
        for batch_id in range(batches):
            batch_lines = lines.where(
                pmod(xxhash64("holder"), lit(batches)) == batch_id
            )
            # Lines already known to be dropped cannot affect any result, so only the rest are stored.
            line_docs = (
                self._surviving(batch_lines).select(*HASH_COLUMNS, "holder").distinct()
            )
            entries = line_docs.groupBy(HASH_COLUMNS).agg(
                count("*").alias("n_docs"), F.max("holder").alias("keeper")
            )
            self.runs.add(f"{name}/{batch_id + 1} of {batches}", entries)
        return self._rebuilt(docs, self._surviving(lines))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Reprocess previously ingested documents, since later batches may have made more of their lines duplicates."""
        return self._rebuilt(docs, self._surviving(self._long_lines(docs)))

    def _long_lines(self, docs: DataFrame) -> DataFrame:
        """Return the hash, document keys and position of each line long enough to be deduplicated."""
        keyed = nest_extra_columns(docs).select(
            row_key(), _split_lines().alias("lines")
        )
        lines = keyed.select("row_key", posexplode("lines").alias("place", "line"))
        line = col("line")
        dedup_key = translate(
            _strip_whitespace(line), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
        )
        long_lines = lines.where(self._is_long(line)).withColumn("key", dedup_key)
        return long_lines.select(
            *[
                xxhash64(lit(hash_column), "key").alias(hash_column)
                for hash_column in HASH_COLUMNS
            ],
            coalesce("row_key.doc_id", lit(_MIN_DOC_ID)).alias("holder"),
            "row_key",
            "place",
        )

    def _surviving(self, lines: DataFrame) -> DataFrame:
        """Drop duplicate lines with a sort-merge anti join against the frequent entries in `runs`."""
        frequent = self.runs.entries().where(col("n_docs") >= self.min_docs)
        # A single struct join key decouples the lines from the runs' bucketing, so Spark can split skewed partitions.
        duplicates = frequent.select(struct(HASH_COLUMNS).alias("hash"), "keeper").hint(
            "merge"
        )
        return lines.join(
            duplicates,
            (struct(HASH_COLUMNS) == col("hash")) & (col("holder") < col("keeper")),
            "left_anti",
        )

    def _rebuilt(self, docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
        positions = retained_lines.groupBy("row_key").agg(
            collect_set("place").alias("surviving")
        )
        df = (
            nest_extra_columns(docs)
            .select("*", row_key())
            .join(positions, "row_key", "left")
            .withColumn("lines", _split_lines())
        )
        short_positions = array_compact(
            transform("lines", lambda line, pos: when(~self._is_long(line), pos))
        )
        df = df.withColumn(
            "kept", sort_array(concat(short_positions, coalesce("surviving", array())))
        )
        output_lines = transform("kept", lambda pos: col("lines")[pos])
        text = when(isnotnull("text"), array_join(output_lines, "\n"))
        n_lines = size("lines").cast("long")
        return unnest_extra_columns(
            df.withColumn("text", text),
            docs,
            n_lines=n_lines,
            n_dropped=n_lines - size("kept"),
        )

    def _is_long(self, line: Column) -> Column:
        return length(_strip_whitespace(line)) >= self.min_chars


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines across a corpus, storing runs in a scratch directory. Results do not depend on `batches`."""
    spark = docs.sparkSession
    runs = LineRunStore(spark, new_scratch_dir(spark))
    cleaned = LineDeduplicator(runs, min_chars, min_docs).ingest(
        "corpus", docs, batches
    )
    StoragePath(spark, runs.folder).discard_at_exit()
    return cleaned


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE.decode()))
