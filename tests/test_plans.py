"""Physical-plan checks: no row-at-a-time Python, no unbounded single-partition window."""

import json

import pytest

from donorlens.plans import campaign_reports, donor_reports, feedback_reports, quality_reports, request_reports, trend_reports

# Reports that build their plan lazily (no model fit or checkpoint on the way).
LAZY = [
    (donor_reports, ["donor_stats", "kpi_scorecard", "kpi_alerts", "donor_last_gift", "tenure_total_correlation",
                     "donor_correlation_matrix", "explore_donors", "donor_table_page", "top_donors_by_total",
                     "column_domains", "role_tenure_pivot", "tenure_histogram", "approx_donor_total_quantiles"]),
    (trend_reports, ["monthly_summary", "daily_donation_totals", "month_over_month", "approx_monthly_donors",
                     "linear_donation_trend", "cohort_counts", "cohort_sizes", "payment_cohort_tags",
                     "retention_matrix", "new_vs_returning_donors"]),
    (request_reports, ["request_brigade_lookup", "requests_by_brigade", "request_products", "requests_by_product",
                       "request_topic_filter", "product_demand_by_topic", "request_amount_histogram"]),
    (campaign_reports, ["campaign_efficiency", "campaign_report_counts", "campaign_daily_accumulated",
                        "campaign_correlation_matrix", "campaign_efficiency_by_brigade", "brigade_demand_vs_funding",
                        "report_coverage_monthly"]),
    (feedback_reports, ["volunteer_reputation", "feedback_tokens", "top_feedback_words", "top_words_per_volunteer",
                        "feedback_sentiment", "feedback_sentiment_full"]),
    (quality_reports, ["payment_quality_report", "orphan_reference_report"]),
]
CASES = [(m, n) for m, names in LAZY for n in names]
# Single-partition windows are allowed only over inputs of bounded size:
# top-k rows, one row per month (or per task), and ROC points.
BOUNDED_GLOBAL_WINDOWS = {"donor_table_page", "top_donors_by_total", "top_feedback_words", "month_over_month"}


def plan_nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_stays_in_the_jvm(spark, data_root, module, name):
    nodes = plan_nodes(getattr(module, name)(spark, str(data_root / "sf0.01")))
    classes = [n["class"].rsplit(".", 1)[-1] for n in nodes]
    assert "BatchEvalPythonExec" not in classes and "ArrowEvalPythonExec" not in classes
    assert "CartesianProductExec" not in classes and "BroadcastNestedLoopJoinExec" not in classes
    global_windows = [n for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]
    if global_windows:
        assert name in BOUNDED_GLOBAL_WINDOWS
