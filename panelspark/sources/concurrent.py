"""Running independent Spark actions side by side from one driver, and counting what they write."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

T = TypeVar("T")


def run_together(tasks: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Start every task's Spark jobs at once and wait for all; results keep the task order.

    Independent writes of small tables then share the cluster instead of queueing, and
    the first failure is raised after all tasks have stopped.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Pass the frame to ``write``, which must write it once, and return the number of rows written."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]
