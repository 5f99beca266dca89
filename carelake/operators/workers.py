"""Helpers for loading values once per Python worker and reusing them across tasks."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def cache_per_worker(spark: SparkSession, loader: Callable[[], T]) -> Callable[[], T]:
    """Memoize an expensive loader for use in tasks. Each worker caches the result in its copy of a broadcast list."""
    cache = spark.sparkContext.broadcast([])

    def get_or_load() -> T:
        if not cache.value:
            cache.value.append(loader())
        return cache.value[0]

    return get_or_load


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast the fields of a bounded-size dataclass, so its class need not be importable on executors."""
    model_cls, fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**fields.value)
