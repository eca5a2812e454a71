"""SparkSession setup for the CLI, and helpers for parallelism and broadcasting."""

import functools
import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default job configuration; entries in ``conf`` take precedence."""
    return (
        SparkSession.builder.appName("arrears")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the entries in ``conf`` that are not already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the number of task slots, whichever is larger."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``action(item)`` in a thread pool to submit Spark jobs concurrently, returning results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock = threading.Lock()
    cached_func = functools.cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


def share(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast an object of bounded size using cloudpickle, so executors don't need its classes installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
