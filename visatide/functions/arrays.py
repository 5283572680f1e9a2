"""Helper functions for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(value))


def tabulate(length: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build the array ``element_fn(0), ..., element_fn(length - 1)``."""
    return F.transform(
        F.array_repeat(F.lit(0), length), lambda _, position: element_fn(position)
    )


def size_or_zero(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first item that satisfies ``predicate``, or null."""
    return F.get(F.filter(items, predicate), 0)


def deduplicate_by_key(structs: Column | str, key: str) -> Column:
    """Keep the first struct for each non-null value of the field ``key``. Sorts to stay efficient on long arrays."""

    def with_position(item: Column, position: Column) -> Column:
        return F.struct(
            item[key].alias("key"), position.alias("position"), item.alias("item")
        )

    def keep_first_per_key(by_key: Column) -> Column:
        return F.filter(
            by_key,
            lambda entry, i: ~F.get(by_key, i - 1)["key"].eqNullSafe(entry["key"]),
        )["item"]

    return bind(F.sort_array(F.transform(structs, with_position)), keep_first_per_key)


def index_of(items: Column | str, value: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``value``, or null."""
    return F.nullifzero(F.array_position(items, value)).cast("int") - 1


def drop_first(items: Column | str, count: Column | int = 1) -> Column:
    """Return the array without its first ``count`` items."""
    return F.filter(items, lambda _, position: position >= count)


def fill_forward(items: Column) -> Column:
    """Forward-fill nulls by repeating each non-null item up to the next non-null item."""

    def fill(values: Column) -> Column:
        def expand_runs(starts: Column) -> Column:
            def expand_run(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.array_size(values))
                return F.array_repeat(F.get(values, start), end - start)

            return F.flatten(F.transform(starts, expand_run))

        run_starts = F.transform(
            values, lambda item, i: F.when(item.isNotNull() | (i == 0), i)
        )
        return bind(F.array_compact(run_starts), expand_runs)

    return bind(items, fill)
