from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from stayline.llm import tables
from stayline.sources.scratch import materialize
from tests.llm.support import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every intermediate table that an operator materializes."""
    plans = []

    def materialize_spy(df: DataFrame, folder: str | None) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df, folder=folder)

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    return plans
