"""Running totals, forward fills, run detection and as-of joins over groups that may be too large for one task.

A regular window sorts each group in a single task. These operators split each group into consecutive blocks, apply
windows within each block, and compute the carry-over from preceding blocks using one summary row per block.

The input is scanned more than once, so callers should materialize it with ``settle`` if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visatide.operators.joins import lookup_join
from visatide.workspace import settle

ROWS_PER_BLOCK = 1 << 15

# Each as-of lookup row holds a key, a time and a few short values, so this limits the broadcast to tens of megabytes.
MOST_BROADCAST_MOMENTS = 500_000

_BLOCK, _PLACE = "_block", "_place"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows annotated with their group, sort key and block. Sort keys must be unique within a group."""

    rows: DataFrame

    @classmethod
    def by_position(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        position_column: str,
        width: int = ROWS_PER_BLOCK,
    ) -> OrderedGroups:
        """Order by an integer column, which limits each block to ``width`` rows without scanning the data."""
        return cls(_with_blocks(rows, keys, [position_column], position_column, width))

    @classmethod
    def by_sorting(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        width: int = ROWS_PER_BLOCK,
    ) -> OrderedGroups:
        """Order by arbitrary columns, assigning row ids after a global sort so blocks stay balanced under skew.

        The ids depend on how Spark partitions the sort, so they are materialized before use.
        """
        sorted_rows = rows.orderBy(*keys, *order_by).withColumn(
            "_position", F.monotonically_increasing_id()
        )
        return cls(
            _with_blocks(settle(sorted_rows), keys, order_by, "_position", width).drop(
                "_position"
            )
        )

    def with_sum_before(self, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value`` over the group's preceding rows; null for the first row."""
        return self._with_prefix(
            name,
            value,
            of_block=F.sum(value),
            of_sequence=F.sum,
            merge=lambda carry_over, local: F.coalesce(
                carry_over + local, carry_over, local
            ),
        )

    def with_last_before(self, name: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` from the group's preceding rows."""
        return self._with_prefix(
            name,
            value,
            of_block=F.max_by(value, F.when(value.isNotNull(), F.col(_PLACE))),
            of_sequence=lambda column: F.last(column, ignorenulls=True),
            merge=lambda carry_over, local: F.coalesce(local, carry_over),
        )

    def _with_prefix(
        self,
        name: str,
        value: Column,
        of_block: Column,
        of_sequence: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        block_summary = self.rows.groupBy(_BLOCK).agg(of_block.alias("_total"))
        carry_over = block_summary.select(
            _BLOCK,
            of_sequence(F.col("_total"))
            .over(_preceding_rows_window(_across_blocks_window()))
            .alias("_inherited"),
        ).filter(F.isnotnull("_inherited"))
        return (
            self.rows.withColumn(
                "_local",
                of_sequence(value).over(_preceding_rows_window(_within_block_window())),
            )
            .join(carry_over, _BLOCK, "left")
            .withColumn(name, merge(F.col("_inherited"), F.col("_local")))
            .drop(_BLOCK, _PLACE, "_inherited", "_local")
        )

    def runs(self, value_column: str) -> DataFrame:
        """Find maximal runs of consecutive rows with the same ``value_column``, using null-safe equality.

        Returns the keys, ``value_column``, ``run_no`` (1-based within the group), ``row_count``, and structs of the
        ordering columns for the run's ``first`` and ``last`` rows and the ``next`` row after it.
        """
        value_struct = F.struct(value_column)
        within_block = _within_block_window()
        is_run_start = (
            ~F.lag(value_struct).over(within_block).eqNullSafe(value_struct)
        ).cast("long")
        numbered = self.rows.select(
            _BLOCK,
            _PLACE,
            value_column,
            is_run_start.alias("_starts"),
            F.lead(_PLACE).over(within_block).alias("_next"),
        ).withColumn(
            "_local_no",
            F.sum("_starts").over(
                within_block.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )

        sortable_value = F.struct(_PLACE, value_struct.alias("boxed"))
        block_summary = numbered.groupBy(_BLOCK).agg(
            F.min(sortable_value).alias("head"),
            F.max(sortable_value).alias("tail"),
            F.max("_local_no").alias("runs"),
        )
        across_blocks = _across_blocks_window()
        continues_run = (
            F.lag("tail.boxed")
            .over(across_blocks)
            .eqNullSafe(F.col("head.boxed"))
            .cast("long")
        )
        offsets = block_summary.withColumn(
            "new_runs", F.col("runs") - continues_run
        ).select(
            _BLOCK,
            (F.sum("new_runs").over(across_blocks) - F.col("runs")).alias("_offset"),
            F.lead(f"head.{_PLACE}").over(across_blocks).alias("_next_block"),
        )

        return (
            numbered.join(offsets, _BLOCK)
            .groupBy(
                f"{_BLOCK}.group",
                (F.col("_offset") + F.col("_local_no")).alias("run_no"),
                value_column,
            )
            .agg(
                F.count("*").alias("row_count"),
                F.min(_PLACE).alias("first"),
                F.max(_PLACE).alias("last"),
                F.max_by(F.coalesce("_next", "_next_block"), _PLACE).alias("next"),
            )
            .select(
                "group.*", value_column, "run_no", "row_count", "first", "last", "next"
            )
        )


def as_of_join(
    rows: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreaker: str,
    salt: Column,
) -> DataFrame:
    """Join each row to the latest ``timeline`` row with the same key at or before its ``time``.

    Ties on time are resolved by the highest value of the unique ``tiebreaker`` column. Unmatched rows get nulls.
    Only the distinct (key, time) pairs in ``rows`` are sorted with the timeline. The resulting lookup table is
    joined back to ``rows``, using ``salt`` if it is too large to broadcast.
    """
    join_keys = [*keys, time]
    state = F.struct(
        *(name for name in timeline.columns if name not in (*join_keys, tiebreaker))
    )
    changes = timeline.select(
        *join_keys, F.lit(False).alias("_asked"), tiebreaker, state.alias("_state")
    )
    query_points = rows.select(*join_keys).distinct().withColumn("_asked", F.lit(True))
    combined = settle(changes.unionByName(query_points, allowMissingColumns=True))
    state_lookup = (
        OrderedGroups.by_sorting(combined, keys, [time, "_asked", tiebreaker])
        .with_last_before("_current", F.col("_state"))
        .filter("_asked AND _current IS NOT NULL")
        .select(*join_keys, "_current.*")
    )
    return lookup_join(
        rows,
        settle(state_lookup),
        join_keys,
        salt,
        most_broadcast_rows=MOST_BROADCAST_MOMENTS,
    )


def _with_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position_column: str,
    width: int,
) -> DataFrame:
    block = F.struct(
        F.struct(*keys).alias("group"),
        F.floor(F.col(position_column) / width).alias("number"),
    )
    return rows.withColumns({_BLOCK: block, _PLACE: F.struct(*order_by)})


def _within_block_window() -> WindowSpec:
    return Window.partitionBy(_BLOCK).orderBy(_PLACE)


def _across_blocks_window() -> WindowSpec:
    return Window.partitionBy(f"{_BLOCK}.group").orderBy(f"{_BLOCK}.number")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
