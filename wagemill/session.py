"""Spark session setup for the CLI, and helpers for sharing a session between independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_NO_UI_CONFIG = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying library defaults for keys not set by `settings` or spark-submit."""
    builder = SparkSession.builder.appName("wagemill").config(
        map={**_NO_UI_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    overrides = {**dict(spark.sparkContext.getConf().getAll()), **(settings or {})}
    for key, default in SQL_DEFAULTS.items():
        spark.conf.set(key, overrides.get(key, default))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config value for the duration of the block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
