"""Upsert and delete by key, on a DataFrame or a stored table."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame

from orderloom.operators.joins import semi_join, anti_join
from orderloom.sources.scratch import cached
from orderloom.sources.tables import Table


@dataclass(frozen=True)
class Upsert:
    """A change set that deletes all target rows matching `keys` and inserts `rows`.

    A key without a new row is a delete. Both DataFrames are read more than once, so cache or checkpoint
    them first. If the target may have skewed keys, pass its `is_hot_key` predicate as `hot`.
    """

    keys: DataFrame
    rows: DataFrame
    hot: Column | None = None

    def displaced(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows that this upsert replaces or deletes."""
        return semi_join(target_df, self.keys, self.hot)

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return `target_df` with this upsert applied."""
        return anti_join(target_df, self.keys, self.hot).unionByName(self.rows)

    @contextmanager
    def matched(
        self, target_df: DataFrame, group: Column
    ) -> Iterator[tuple["Upsert", DataFrame]]:
        """Yield this upsert restricted to the keys found in `target_df`, and the `group` values it affects.

        Only key columns are shuffled to find them. The matched keys are usually few enough for Spark to
        broadcast, in which case unchanged rows are not shuffled at all.
        """
        group_col = group.alias("_group")
        with cached(
            self.displaced(target_df).select(group_col, *self.keys.columns).distinct()
        ) as matched_keys:
            affected_groups = (
                matched_keys.select("_group")
                .union(self.rows.select(group_col))
                .distinct()
            )
            yield replace(self, keys=matched_keys.drop("_group")), affected_groups

    def write_to(self, table: Table, **metadata: Any) -> None:
        """Apply the upsert to `table` in a single commit, rewriting only the affected partitions."""
        if not table.is_partitioned():
            table.replace(
                table.gathered(
                    self.applied_to(table.read()) if table.exists() else self.rows
                ),
                **metadata,
            )
            return
        with self.matched(table.read(), table.partitioning.value().cast("string")) as (
            upsert,
            affected_partitions,
        ):
            if partitions := {name for (name,) in affected_partitions.collect()}:
                upsert.write_to_partitions(table, partitions, **metadata)

    def write_to_partitions(
        self, table: Table, partitions: Collection[str], **metadata: Any
    ) -> None:
        """Like `write_to`, but read and rewrite only `partitions`, which must cover all deleted and inserted rows."""
        repartitioned = replace(self, rows=table.gathered(self.rows))
        merged_df = (
            repartitioned.applied_to(table.read(partitions))
            if table.exists()
            else repartitioned.rows
        )
        table.replace_partitions(merged_df, partitions, **metadata)
