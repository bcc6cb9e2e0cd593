"""Every named job against its reference SQL, on the small and the odd-rows tables."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs
from salesmart.plans.reference_sql import REFERENCE_SQL, STAMPED_OUTPUTS
from tests.compare import assert_same_rows
from tests.conftest import duck_for

ORDERED = {"daily_sorted", "monthly_sorted", "table_preview"}
NAMES = sorted(REFERENCE_SQL)


def _check(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    columns = [c for c in df.columns if not (name in STAMPED_OUTPUTS and c == "loaded_at")]
    assert_same_rows(df, duck_for(tables_dir), REFERENCE_SQL[name], columns, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
