"""SparkSession setup for the command-line jobs, with concurrency and serialization helpers."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Default Spark config for these jobs. Values set by the cluster take precedence.
SESSION_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def build_session(app_name: str = "tallyhouse") -> SparkSession:
    """Get or create a SparkSession. The master and executor resources are configured through ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``options`` for the duration of a ``with`` block, skipping keys already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, options[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent steps concurrently so the cluster doesn't sit idle during a step's final stage.

    Results are returned in the order of ``steps``. If any fail, the exception from the first failed step in that
    order is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_for_pickling(module_name: str) -> None:
    """Register a module to be pickled by value so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
