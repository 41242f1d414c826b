"""Check that every query with DuckDB reference SQL returns the same result as that SQL."""

import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from cinetally.plans.directory import QUERIES, get_reference_sql
from tests.helpers import assert_same_table, run_sql

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Queries without reference SQL have dedicated tests; here they only need to handle empty input.
QUERY_CASES = [
    (name, tables)
    for name in QUERIES
    for tables in ("small_dir", "odd_dir", "empty_dir")
    if get_reference_sql(name) or tables == "empty_dir"
]


@pytest.fixture(scope="module")
def plans(spark):
    """Record the slow operators in every checkpointed, written or collected plan, by thread ID."""
    operators_by_thread = defaultdict(set)
    df_class = type(spark.range(0))

    def with_plan_recording(action):
        def wrapper(df, *args, **kwargs):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            operators_by_thread[threading.get_ident()] |= {
                name for name in SLOW_OPERATORS if name in plan
            }
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(df_class, name, with_plan_recording(getattr(df_class, name)))
        patch.setattr(
            df_class, "write", property(with_plan_recording(df_class.write.fget))
        )
        yield operators_by_thread
    # Any remaining entries come from streaming micro-batches, which run in their own threads.
    assert not any(operators_by_thread.values())


@pytest.fixture(scope="module")
def outcomes(spark, plans, request):
    """Yield futures for the selected cases. A tiny query leaves most cores idle, so several run
    concurrently; cases of the same query run on one thread because they may share a view name.
    """

    def run_query(name, data_dir):
        plans.pop(threading.get_ident(), None)
        return QUERIES[name](spark, data_dir).toArrow(), plans.pop(
            threading.get_ident()
        )

    executors = [ThreadPoolExecutor(1) for _ in range(5)]
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name, tables = item.callspec.params["name"], item.callspec.params["tables"]
            executor = executors[list(QUERIES).index(name) % len(executors)]
            futures[name, tables] = executor.submit(
                run_query, name, request.getfixturevalue(tables)
            )
    yield futures
    for executor in executors:
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), QUERY_CASES)
def test_query_matches_reference_sql(outcomes, request, name, tables):
    actual, slow_operators = outcomes[name, tables].result()
    assert not slow_operators
    if get_reference_sql(name):
        assert_same_table(
            actual, run_sql(request.getfixturevalue(tables), get_reference_sql(name))
        )
