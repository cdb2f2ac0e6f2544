"""Run independent model fits concurrently, so that one fit's stages can use the cores another leaves idle."""

from __future__ import annotations

import contextvars
import functools
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tastegraph.plans.scratch import materialize_and_clean_up

MAX_CONCURRENT_FITS = 6
# This many ratings across concurrent fits nearly saturates the cluster. More fits would only add disk use and broadcasts.
CONCURRENT_RATINGS = 20_000_000

Case = TypeVar("Case")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Case], Result],
    cases: Iterable[Case],
    at_once: int = MAX_CONCURRENT_FITS,
) -> list[Result]:
    """Return ``work(case)`` for every case, using threads that inherit the caller's job group and scratch scope."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(work),
                case,
            )
            for case in cases
        ]
        return [future.result() for future in futures]


def union_concurrently(
    spark: SparkSession, work: Callable[[Case], DataFrame], cases: Iterable[Case]
) -> DataFrame:
    """Run ``work(case)`` concurrently for every case and union the results by column name."""
    return functools.reduce(DataFrame.unionByName, run_concurrently(spark, work, cases))


def choose_fit_concurrency(ratings: DataFrame) -> int:
    """Return the number of fits to run concurrently on a materialized ratings table."""
    return max(
        1, min(MAX_CONCURRENT_FITS, CONCURRENT_RATINGS // max(1, ratings.count()))
    )


def union_fits(
    ratings: DataFrame, work: Callable[[Case], DataFrame], cases: Collection[Case]
) -> DataFrame:
    """Like :func:`union_concurrently`, with concurrency limited by the size of the materialized ``ratings``.

    If the fits cannot all run at once, each result is materialized and its intermediate data deleted.
    """
    spark = ratings.sparkSession
    at_once = choose_fit_concurrency(ratings)
    if at_once >= len(cases):
        return union_concurrently(spark, work, cases)
    results = run_concurrently(
        spark,
        lambda case: materialize_and_clean_up(spark, "fitted", lambda: work(case)),
        cases,
        at_once,
    )
    return functools.reduce(DataFrame.unionByName, results)
