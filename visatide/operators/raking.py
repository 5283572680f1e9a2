"""Iterative proportional fitting of a two-way table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visatide.workspace import settle

_STEPS_PER_PLAN = 10


def rake(
    cells: DataFrame,
    margins: tuple[str, str],
    target_column: str,
    fitted_column: str,
    iterations: int,
) -> DataFrame:
    """Scale ``fitted_column`` so that its totals approach those of ``target_column`` along both margins.

    Each iteration fits the first margin, then the second; cells that sum to 0 stay 0. ``cells`` must already be
    aggregated to one row per pair of margin values, so each window partition is bounded by the other margin's
    cardinality, regardless of the number of source records.
    """
    cells = cells.withColumn(fitted_column, F.col(fitted_column).cast("double"))
    for step, margin in enumerate(margins * iterations):
        if step % _STEPS_PER_PLAN == 0:
            cells = settle(cells)
        window = Window.partitionBy(margin)
        factor = F.zeroifnull(
            F.try_divide(
                F.sum(target_column).over(window), F.sum(fitted_column).over(window)
            )
        )
        cells = cells.withColumn(fitted_column, F.col(fitted_column) * factor)
    return cells
