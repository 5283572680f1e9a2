"""Build and sanitize file, folder and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visatide.functions.arrays import bind, fill_forward, deduplicate_by_key, tabulate
from visatide.functions.text import empty_to_null


def sanitize_name(text: Column | str) -> Column:
    """Replace slashes and backslashes with ``-`` and spaces with ``_``."""
    return F.translate(text, "/\\ ", "--_")


def build_export_name(month: Column, occupation: Column, run_date: Column) -> Column:
    """Build an export filename from the month (null for multiple months), requested occupation and run date."""
    return F.format_string(
        "eoi_%s_%s_%s.csv",
        F.coalesce(F.translate(month, "/\\", "--"), F.lit("All-Months")),
        sanitize_name(F.coalesce(empty_to_null(occupation), F.lit("All"))),
        F.date_format(F.to_date(run_date), "yyyyMMdd"),
    )


def folder_label(text: Column) -> Column:
    """Return a short, filesystem-safe label, appending a hash to avoid collisions if the text was altered."""
    label = F.substring(F.regexp_replace(text, "[^A-Za-z0-9_.-]", "_"), 1, 120)
    digest = F.substring(F.sha2(text, 256), 1, 16)
    return F.when(label == text, label).otherwise(F.concat(label, F.lit("-"), digest))


def id_bucket_folder(id_col: str) -> Column:
    """Return the folder name for each bucket of 10,000 IDs, to stay within filesystem directory entry limits."""
    return F.format_string(
        "%dxxxx", F.call_function("div", F.col(id_col), F.lit(10_000))
    )


def sanitize_path(path: Column) -> Column:
    """Rewrite only the segments of a relative path that allow path traversal or that a filesystem would reject."""

    def sanitize_segment(segment: Column) -> Column:
        is_unsafe = segment.rlike(r"\A\.*\z|[\p{Cntrl}\\:]") | (
            F.octet_length(segment) > 240
        )
        extension = F.regexp_extract(segment, r"\.\w{1,8}\z", 0)
        return F.when(
            is_unsafe, F.concat(folder_label(F.concat(segment, F.lit("?"))), extension)
        ).otherwise(segment)

    return F.array_join(F.transform(F.split(path, "/"), sanitize_segment), "/")


def build_column_names(header: Column | str, width: Column) -> Column:
    """Build ``width`` column names from the header, falling back to ``col_i`` for null or missing entries."""
    return tabulate(
        width, lambda i: F.coalesce(F.get(header, i), F.concat(F.lit("col_"), i))
    )


def occurrences(names: Column) -> Column:
    """Count the earlier occurrences of each name in the array. Sorts to stay efficient on wide tables."""

    def count_prior(ordered: Column) -> Column:
        run_starts = F.transform(
            ordered,
            lambda x, i: F.when(
                ~F.get(ordered, i - 1)["name"].eqNullSafe(x["name"]), i
            ),
        )
        counts = F.transform(fill_forward(run_starts), lambda start, i: i - start)
        return F.sort_array(
            F.zip_with(
                ordered, counts, lambda x, n: F.struct(x["position"], n.alias("n"))
            )
        )["n"]

    by_name = F.sort_array(
        F.transform(
            names, lambda name, i: F.struct(name.alias("name"), i.alias("position"))
        )
    )
    all_unique = F.array_size(F.array_distinct(names)) == F.array_size(names)
    return F.when(all_unique, F.array_repeat(F.lit(0), F.array_size(names))).otherwise(
        bind(by_name, count_prior)
    )


def suffix_duplicate_names(names: Column) -> Column:
    """Append ``.1``, ``.2`` and so on to duplicate names, leaving the first occurrence unchanged."""

    def add_suffixes(values: Column) -> Column:
        return F.zip_with(
            values,
            occurrences(values),
            lambda name, n: F.concat_ws(".", name, F.when(n > 0, n)),
        )

    return bind(names, add_suffixes)


def unique_column_positions(names: Column | str) -> Column:
    """Return the positions of columns whose name neither duplicates an earlier one nor ends in ``.1``."""
    indexed = F.transform(
        names, lambda name, i: F.struct(name.alias("name"), i.alias("position"))
    )
    return F.sort_array(
        F.filter(
            deduplicate_by_key(indexed, "name"), lambda x: ~x["name"].endswith(".1")
        )["position"]
    )
