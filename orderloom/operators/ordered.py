"""Running aggregates, lag and lead over ordered groups of any size.

A window function processes each group in a single task, and a global ranking sends all rows to one
task. Here rows are range-partitioned by group key and sort order into similarly sized partitions
(slices), so a large group spans many of them. Windows run within each slice. Only a slice's first and
last groups can cross a boundary, so the carry-over between slices is at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.operators.joins import semi_join, lookup_join
from orderloom.sources.scratch import checkpoint

_SLICE, _POSITION = "_slice", "_position"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups, with chainable methods that add window columns.

        OrderedGroups.of(payments, ["account"], ["paid_at", "payment_id"]).running_sums(balance="amount").rows()

    As with window functions, results are non-deterministic if the sort order has ties.
    """

    _keys: tuple[str, ...]
    _all: DataFrame
    _at_edges: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        slices: int | None = None,
    ) -> "OrderedGroups":
        """Range-partition and sort `df`. Empty `keys` means one group. By default Spark picks the number of slices."""
        sort_cols = [*keys, *order_by]
        partitioned = (
            df.repartitionByRange(slices, *sort_cols)
            if slices
            else df.repartitionByRange(*sort_cols)
        )
        position_cols = {
            _SLICE: spark_partition_id(),
            _POSITION: monotonically_increasing_id(),
        }
        # Range bounds are sampled, so checkpoint to ensure that both downstream plans read the same slices.
        sliced = checkpoint(
            partitioned.sortWithinPartitions(*sort_cols).withColumns(position_cols)
        )
        return cls(
            tuple(keys), sliced, _boundary_rows(sliced, keys) if keys else sliced
        )

    def rows(self) -> DataFrame:
        return self._all.drop(_SLICE, _POSITION)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; subsequent operations only see those matching `condition`."""
        return self._map(lambda df: df.where(condition))

    def running_sums(self, **values: Column | str) -> "OrderedGroups":
        """Add a per-group running sum for each keyword argument, including the current row. Values must be non-null."""
        window_exprs = {
            name: (
                F.sum(value).over(self._rows_so_far()),
                F.sum(F.sum(value)).over(self._earlier_slices()),
            )
            for name, value in values.items()
        }
        return self._add(
            window_exprs, lambda local, carry: local + coalesce_zero(carry)
        )

    def row_number(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within each group as a 64-bit integer."""
        return self.running_sums(**{name: lit(1)})

    def running_max(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the per-group running maximum of `value`, including the current row."""
        carry = F.max(F.max(value)).over(self._earlier_slices())
        return self._add(
            {name: (F.max(value).over(self._rows_so_far()), carry)}, greatest
        )

    def lag(self, name: str, value: str) -> "OrderedGroups":
        """Add the previous row's `value`, or null for a group's first row. `value` must be non-null."""
        carry = F.lag(max_by(value, _POSITION)).over(self._slices())
        return self._add({name: (F.lag(value).over(self._rows()), carry)}, coalesce)

    def lead(self, name: str, value: str) -> "OrderedGroups":
        """Add the next row's `value`, or null for a group's last row. `value` must be non-null."""
        carry = F.lead(min_by(value, _POSITION)).over(self._slices())
        return self._add({name: (F.lead(value).over(self._rows()), carry)}, coalesce)

    def _rows(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self._keys).orderBy(_POSITION)

    def _rows_so_far(self) -> WindowSpec:
        return self._rows().rowsBetween(Window.unboundedPreceding, 0)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE)

    def _earlier_slices(self) -> WindowSpec:
        return self._slices().rowsBetween(Window.unboundedPreceding, -1)

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        return replace(
            self, _all=transform(self._all), _at_edges=transform(self._at_edges)
        )

    def _add(
        self,
        window_exprs: dict[str, tuple[Column, Column]],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add columns by combining each slice-local result with the carry-over from other slices."""
        join_keys = [_SLICE, *self._keys]
        carry_struct = struct(
            *[carry.alias(name) for name, (_, carry) in window_exprs.items()]
        )
        # Safe to broadcast: at most two rows per slice, regardless of data size.
        carry_df = broadcast(
            self._at_edges.groupBy(join_keys).agg(carry_struct.alias("_carried"))
        )

        def add_columns(df: DataFrame) -> DataFrame:
            local_df = df.withColumns(
                {name: local for name, (local, _) in window_exprs.items()}
            )
            combined_cols = {
                name: combine(col(name), col("_carried")[name]) for name in window_exprs
            }
            return (
                lookup_join(local_df, carry_df, join_keys, "left")
                .withColumns(combined_cols)
                .drop("_carried")
            )

        return self._map(add_columns)


def _boundary_rows(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each slice's first and last groups. A hash collision only adds a harmless extra group."""
    hashed = sliced.withColumn("_group", xxhash64(*keys))
    boundary_hashes = array(min_by("_group", _POSITION), max_by("_group", _POSITION))
    boundary_groups = hashed.groupBy(_SLICE).agg(
        explode(array_distinct(boundary_hashes)).alias("_group")
    )
    return semi_join(hashed, broadcast(boundary_groups)).drop("_group")
