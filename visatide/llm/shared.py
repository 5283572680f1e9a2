"""Helper objects that are built once per Python worker and cached across tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import SparkSession

Helper = TypeVar("Helper")


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Helper], *args: Any
) -> Callable[[], Helper]:
    """Broadcast ``args`` and return a function that lazily builds and caches ``factory(*args)`` on each worker.

    The helper is cached inside the broadcast value, which a worker evicts when it runs a task that does not use it.
    The helper may be rebuilt at any time, so results must not depend on its accumulated state.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_helper() -> Helper:
        cache = broadcast.value
        if "helper" not in cache:
            cache["helper"] = factory(*cache["arguments"])
        return cache["helper"]

    return get_helper
