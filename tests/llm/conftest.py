import pytest

from wardflow.llm import frames


@pytest.fixture
def settled_plans(monkeypatch):
    """Capture the physical plan of each intermediate DataFrame materialized during the test, keyed by purpose."""
    plans, original_stage = {}, frames.stage_measured

    def capture_plan_and_stage(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return original_stage(df, purpose)

    monkeypatch.setattr(frames, "stage_measured", capture_plan_and_stage)
    return plans
