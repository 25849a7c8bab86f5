"""Rolling and cumulative sums over a long series, partitioned into *blocks* so that no task sorts all of it.

The input rows (``cells``) are normally per-second aggregates of many trips.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    when,
)

from cabrank.functions.numbers import sum_columns
from cabrank.functions.times import SECONDS_PER_DAY

SECOND = "_second"
_BLOCK = "_block"
_OFFSET = "_offset"


class Timeline:
    """Builder that adds window columns to time series ordered by ``SECOND``, with one series per value of ``keys``.

    ``num_partitions`` sets the partition count for trailing sums. By default, Spark chooses it.
    """

    def __init__(
        self,
        cells: DataFrame,
        keys: Sequence[str] = (),
        num_partitions: int | None = None,
    ):
        self._tasks = num_partitions
        self._source = cells
        self._keys = list(keys)
        self._block = _block_of(SECONDS_PER_DAY)
        self.cells = cells.withColumns({_BLOCK: self._block, _OFFSET: col(SECOND)})

    def add_column(self, name: str, value: Column) -> None:
        self.cells = self.cells.withColumn(name, value)

    def add_trailing_sums(
        self,
        sum_cols: Mapping[str, str],
        window_seconds: int,
        include_current: bool = True,
    ) -> None:
        """Add sums over the trailing ``window_seconds``. ``sum_cols`` maps each output column to its input column.

        Blocks are as long as the window. Each row goes to its own block and is replicated to the
        next one at the same offset. A window then consists of the replicas from its offset onward plus
        the block's own rows up to its offset, and both are running sums. Nothing is subtracted, so an
        outlier cannot corrupt windows that do not contain it.
        """
        if window_seconds < 1:
            raise ValueError(
                f"a window must be at least one second long, not {window_seconds}"
            )
        self._block = _block_of(window_seconds)
        exploded = self.cells.withColumn("_guest", expr("explode(array(0, 1))"))
        exploded = exploded.withColumns(
            {_BLOCK: self._block + col("_guest"), _OFFSET: pmod(SECOND, window_seconds)}
        )
        if self._tasks:
            exploded = exploded.repartition(self._tasks, *self._keys, _BLOCK)
        is_replica = col("_guest") == 1

        block_window = Window.partitionBy(*self._keys, _BLOCK)
        suffix_window = block_window.orderBy(desc(_OFFSET))
        prefix_window = block_window.orderBy(_OFFSET).rangeBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )

        def running_sum(
            input_col: str, condition: Column, window: WindowSpec
        ) -> Column:
            return _coalesce_zero(F.sum(when(condition, col(input_col))).over(window))

        replica_sums = {
            output_col: running_sum(input_col, is_replica, suffix_window)
            for output_col, input_col in sum_cols.items()
        }
        window_sums = {
            output_col: col(output_col)
            + running_sum(input_col, ~is_replica, prefix_window)
            for output_col, input_col in sum_cols.items()
        }
        self.cells = (
            exploded.withColumns(replica_sums)
            .withColumns(window_sums)
            .filter(~is_replica)
            .drop("_guest")
        )

    def add_previous(self, columns: Sequence[str], output_col: str) -> None:
        """Add the previous row's ``columns`` as a struct, regardless of the time gap. It is null for the first row.

        Keys must not be null. The first row of a block takes its value from a table of each block's last
        row, which grows with the time span rather than the data volume. The previous step's blocks are
        reused, so the rows are not shuffled again.
        """
        block_keys = [*self._keys, _BLOCK]
        # Keeping all columns here lets both branches reuse the same shuffle instead of scanning twice.
        full_row = struct(
            SECOND, *(column for column in self._source.columns if column != SECOND)
        )
        block_ends = (
            self._source.withColumn(_BLOCK, self._block)
            .groupBy(block_keys)
            .agg(F.max(full_row).alias("_end"))
        )
        end_values = struct(*(col("_end")[column].alias(column) for column in columns))
        lag_across_blocks = lag(end_values).over(
            Window.partitionBy(self._keys).orderBy(_BLOCK)
        )
        lag_within_block = lag(struct(*columns)).over(
            Window.partitionBy(block_keys).orderBy(_OFFSET)
        )

        block_starts = block_ends.select(*block_keys, lag_across_blocks.alias("_start"))
        joined = self.cells.withColumn(output_col, lag_within_block).join(
            block_starts, block_keys, "left"
        )
        self.cells = joined.withColumn(output_col, coalesce(output_col, "_start")).drop(
            "_start"
        )


def with_prefix_sums(
    cells: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    order_by: Sequence[str],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add exclusive prefix sums within each series. ``sum_cols`` maps each output column to its input column.

    ``block_id`` splits the ``order_by`` ordering into contiguous ranges. Each is summed in its own task,
    and only one row per block passes through the window that spans the series.
    """
    series_key = {"_series": struct(*keys)} if keys else {}
    block_keys = [_BLOCK, *series_key]
    cells = cells.withColumns({_BLOCK: _coalesce_zero(block_id), **series_key})

    def sum_preceding(
        input_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return _coalesce_zero(F.sum(input_col).over(window))

    preceding_block_sums = (
        sum_preceding(input_col, [*series_key], [_BLOCK]).alias(output_col)
        for output_col, input_col in sum_cols.items()
    )
    offsets = (
        cells.groupBy(block_keys)
        .agg(*sum_columns(*sum_cols.values()))
        .select(*block_keys, *preceding_block_sums)
    )
    prefix_sums = {
        output_col: col(output_col) + sum_preceding(input_col, block_keys, order_by)
        for output_col, input_col in sum_cols.items()
    }
    return (
        cells.join(offsets, block_keys, "left")
        .withColumns(prefix_sums)
        .drop(*block_keys)
    )


def get_field_or_default(
    struct_col: str, field_name: str, default: Column | float
) -> Column:
    """Return a struct field, or ``default`` if the struct itself is null. A null field stays null."""
    return when(isnull(struct_col), default).otherwise(col(struct_col)[field_name])


def _block_of(block_seconds: int) -> Column:
    # A nullable join key would make Spark add a null filter to one branch, preventing scan reuse.
    return _coalesce_zero(floor(col(SECOND) / block_seconds))


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
