"""Concurrent steps: results in order, every task runs, the first failure is raised."""

from __future__ import annotations

import pytest

from stratum.concurrent import run_all


def test_results_keep_task_order():
    assert run_all([lambda i=i: i * i for i in range(5)], max_parallel=2) == [0, 1, 4, 9, 16]


def test_every_task_runs_before_a_failure_is_raised():
    ran = []

    def ok(tag):
        def run():
            ran.append(tag)
            return tag

        return run

    def boom():
        raise ValueError("failed step")

    with pytest.raises(ValueError, match="failed step"):
        run_all([ok("a"), boom, ok("b")])
    assert sorted(ran) == ["a", "b"]
