"""Every query with reference SQL returns the rows DuckDB computes from the same files."""

import inspect

import pytest

from compare import diff, duckdb_rows, reference_sql
from donorlens.plans import (
    campaign_reports,
    churn_reports,
    donor_reports,
    feedback_reports,
    jobs,
    quality_reports,
    refresh,
    request_reports,
    trend_reports,
)

MODULES = [donor_reports, trend_reports, request_reports, campaign_reports, feedback_reports, churn_reports, quality_reports, jobs, refresh]


def plan_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and inspect.isfunction(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = str(data_root / folder)
    df = plan_function(name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, SQL[name])
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) is None
