"""Tests for running actions concurrently."""

import time
from threading import Barrier

import pytest

from tallyhouse.concurrency import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=30)

    def action(name):
        start_barrier.wait()
        return name, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(spark, lambda: action("a"), lambda: action("b"))
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [("a", "caller"), ("b", "caller")]


def test_exception_is_raised_after_other_actions_complete(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
