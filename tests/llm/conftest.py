"""Fixtures shared by the corpus operator tests."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, random_text_rows, read_table_rows


@pytest.fixture(scope="session")
def mixed_rows(sample):
    """Return the sample documents plus edge-case and randomly generated rows."""
    return (
        read_table_rows(sample, "documents", "doc_id", "text")
        + EDGE_CASE_ROWS
        + random_text_rows()
    )


@pytest.fixture
def jvm_only(spark):
    """Fail the test if any query it ran has a Python operator in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    yield
    for execution in iter_executions():
        if execution.executionId() <= baseline_id:
            break
        plan = execution.physicalPlanDescription()
        assert not any(
            operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
        )
