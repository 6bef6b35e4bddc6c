"""Run independent Spark jobs of one step at the same time.

Jobs submitted from several driver threads share the cluster under Spark's scheduler, so small per-dataset
jobs (one copy or promotion per lookup) overlap instead of queueing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: Sequence[Callable[[], T]], max_parallel: int = 8) -> list[T]:
    """Run every task, at most ``max_parallel`` at a time; results in task order.

    Every task runs to its end even if another fails; the first failure is then raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    failed = next((e for e in errors if e is not None), None)
    if failed is not None:
        raise failed
    return [f.result() for f in futures]
