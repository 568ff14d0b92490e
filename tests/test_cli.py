"""The command line runs reports and jobs with the active session."""

from donorlens.__main__ import main
from donorlens.plans.runs import current_output


def test_report_and_job_from_the_command_line(spark, data_root, tmp_path, capsys):
    main(["report", "kpi_scorecard", str(data_root / "sf0.01"), "--rows", "7"])
    shown = capsys.readouterr().out
    assert "total_donations" in shown and "avg_tenure_days" in shown
    main(["job", "retention", str(data_root / "sf0.01"), "--out", str(tmp_path / "retention")])
    for name in ("retention", "cohort_sizes"):
        assert spark.read.parquet(current_output(spark, str(tmp_path / "retention"), name)).count() > 0
