"""Union all scraped tables into one wide table with a column per distinct header title.

There may be too many columns for a single Parquet file, so the table is stored in column groups, each keyed by
``table_id`` and ``row_idx``. A ``names`` lookup table maps each title to its column name and group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visatide.functions.arrays import index_of
from visatide.plans.scrape.ragged import (
    ROW_KEY,
    get_header_titles,
    get_rows_with_titles,
)
from visatide.sources.sinks import write_table
from visatide.workspace import run_concurrently, settle

NAMES_PER_GROUP = 400

_GROUP_COLUMN = "column_group"


def write_wide_table(
    df: DataFrame, path: str, main_titles: Sequence[str] = ()
) -> DataFrame:
    """Write the ``names`` and ``columns`` tables, partitioned by column group, and return the first group.

    The first group contains ``main_titles`` and every row. Other groups contain only rows from tables that use
    their columns.
    """
    spark = df.sparkSession
    titles_df = settle(get_header_titles(df))
    num_groups = max(math.ceil(titles_df.count() / NAMES_PER_GROUP), 1)

    def assign_group(title: Column) -> Column:
        return F.when(title.isin(*main_titles), 0).otherwise(
            F.pmod(F.hash(title), F.lit(num_groups))
        )

    group_ids = F.array_distinct(
        F.array_append(F.transform(F.array_compact("titles"), assign_group), 0)
    )
    partitioned_df = settle(
        get_rows_with_titles(df).withColumn(_GROUP_COLUMN, F.explode(group_ids)),
        folder_by=_GROUP_COLUMN,
    )

    def write_group(group_id: int) -> DataFrame:
        group_titles = sorted(
            row["title"]
            for row in titles_df.filter(
                assign_group(F.col("title")) == group_id
            ).collect()
        )
        column_names = _make_unique_column_names(
            group_titles if group_id else [*main_titles, *group_titles]
        )
        cell_cols = (
            F.get("cells", index_of("titles", title)).alias(name)
            for title, name in column_names.items()
        )
        wide_df = partitioned_df.filter(F.col(_GROUP_COLUMN) == group_id).select(
            *ROW_KEY, *cell_cols, _GROUP_COLUMN
        )
        names_table = pa.table(
            {"title": list(column_names), "column_name": list(column_names.values())}
        )
        names_df = spark.createDataFrame(
            names_table, "title string, column_name string"
        ).withColumn(_GROUP_COLUMN, F.lit(group_id))
        stored_df, _ = run_concurrently(
            spark,
            lambda: write_table(
                wide_df,
                f"{path}/columns",
                [_GROUP_COLUMN],
                keep_other_folders=group_id > 0,
            ),
            lambda: write_table(
                names_df.coalesce(1),
                f"{path}/names",
                [_GROUP_COLUMN],
                keep_other_folders=group_id > 0,
            ),
        )
        return stored_df.filter(F.col(_GROUP_COLUMN) == group_id).drop(_GROUP_COLUMN)

    first_group_df = write_group(0)
    for group_id in range(1, num_groups):
        write_group(group_id)
    return first_group_df


def _make_unique_column_names(titles: Iterable[str]) -> dict[str, str]:
    """Map titles to case-insensitively unique column names."""
    used_names = {*ROW_KEY, _GROUP_COLUMN}
    column_names = {}
    for title in dict.fromkeys(titles):
        candidates = (
            f"{title or 'unnamed'}_{n}" if n else title or "unnamed" for n in count()
        )
        column_names[title] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(column_names[title].lower())
    return column_names
