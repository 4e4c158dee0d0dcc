import pytest

from riskframes.sources import storage


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def staged_plans(monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame staged during a test."""
    plans, original_staged = [], storage.staged

    def capture_plan_and_stage(df):
        plans.append(plan_of(df))
        return original_staged(df)

    monkeypatch.setattr(storage, "staged", capture_plan_and_stage)
    return plans
