"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("fleetlens").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """Thread-safe, reference-counted :func:`session_settings`: the last block to exit restores the original values."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = Lock()
        self._holders: Counter[SparkSession] = Counter()
        self._restore: dict[SparkSession, ExitStack] = {}

    @contextmanager
    def held_in(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._holders[spark]:
                self._restore[spark] = ExitStack()
                self._restore[spark].enter_context(
                    session_settings(spark, self._settings)
                )
            self._holders[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._holders[spark] -= 1
                if not self._holders[spark]:
                    del self._holders[spark]
                    self._restore.pop(spark).close()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
