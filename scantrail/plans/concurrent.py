"""Run independent Spark jobs at the same time.

Writes of unrelated tables (the four staging tables, the five dimensions,
the two outputs of one load) do not depend on each other. Submitting them
from a small thread pool lets the scheduler overlap their stages instead of
leaving executors idle between one small job and the next.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run every task; return their results by name. The first failure is raised."""
    if len(tasks) <= 1 or max_workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
