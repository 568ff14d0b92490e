"""CSV exchange, ingest with quarantine, versioned merges and restartable streams."""

import datetime as dt

import pytest

from donorlens.plans import ingest, merge
from donorlens.sources.csv import read_csv_table, read_csv_with_schema, write_csv
from donorlens.streaming import payments as streams

# Invented rows with text that is hard to round-trip through CSV.
TRICKY = [
    ("drone", 3, 10.5, 3.5),
    (" padded ", 1, 0.0, None),
    ('say "hi", then\nleave', 2, 1.25, 0.625),
    ("Невідомо", 4, 1e6, 250000.0),
    ("", 1, 2.0, 2.0),
    (None, 1, 3.0, 3.0),
]
DDL = "product string, request_count bigint, total_amount double, avg_amount double"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, DDL)
    path = str(tmp_path / "out")
    write_csv(df, path, ["product", "request_count", "total_amount", "avg_amount"])
    back = read_csv_with_schema(spark, path, DDL)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(TRICKY, key=repr)
    header = next(p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-")).read_text().splitlines()[0]
    assert header == "product,request_count,total_amount,avg_amount"


def test_read_by_name_with_alias_extra_column_and_bad_values(spark, tmp_path):
    src = tmp_path / "campaigns.csv"
    src.write_text(
        "extra,create_date_levy,accumulated,request_id,id\n"
        "x,2024-05-01 09:00:00,250,1,1\n"
        "y,not-a-date,abc,2,2\n"
        "z,2024-05-03 00:00:00.250000,40,,3\n",
        encoding="utf-8",
    )
    rows = {r.id: r for r in read_csv_table(spark, str(src), "campaigns").collect()}
    assert rows[1].create_date == dt.datetime(2024, 5, 1, 9) and rows[1].accumulated == 250.0
    assert rows[2].create_date is None and rows[2].accumulated is None and rows[2].request_id == 2
    assert rows[3].create_date == dt.datetime(2024, 5, 3, 0, 0, 0, 250000) and rows[3].request_id is None


def test_ingest_quarantines_rows_without_key(spark, tmp_path):
    exports = tmp_path / "csv"
    (exports / "brigades.csv").mkdir(parents=True)
    (exports / "brigades.csv" / "part-0.csv").write_text('name,id\n"North, 1st",1\nSouth,oops\n"Півн""ічна",3\n', encoding="utf-8")
    out = ingest.ingest_exports(spark, str(exports), str(tmp_path / "tables"), ["brigades"]).first()
    assert (out.rows_read, out.rows_written, out.rows_quarantined) == (3, 2, 1)
    names = {r.id: r.name for r in spark.read.parquet(str(tmp_path / "tables" / "brigades")).collect()}
    assert names == {1: "North, 1st", 3: 'Півн"ічна'}
    assert spark.read.parquet(str(tmp_path / "tables" / "_quarantine" / "brigades")).count() == 1


PAY_DDL = "id bigint, user_id bigint, create_date timestamp_ntz, amount double"


def batch(spark, rows):
    return spark.createDataFrame(rows, PAY_DDL)


def test_payment_upsert_is_idempotent_and_ordered(spark, tmp_path):
    t = str(tmp_path / "pay")
    d = dt.datetime(2024, 1, 1)
    b0 = batch(spark, [(1, 10, d, 5.0), (2, None, None, None)])
    b1 = batch(spark, [(1, 10, d, 5.0), (3, 11, d, 7.0), (3, 11, d, 7.0)])
    assert merge.apply_payment_batch(spark, t, 0, b0)
    assert merge.apply_payment_batch(spark, t, 1, b1)
    assert not merge.apply_payment_batch(spark, t, 0, b0)
    assert not merge.apply_payment_batch(spark, t, 1, b1)
    got = sorted(map(tuple, merge.payments_table(spark, t).collect()), key=repr)
    assert got == sorted([(1, 10, d, 5.0), (2, None, None, None), (3, 11, d, 7.0)], key=repr)
    try:
        merge.apply_payment_batch(spark, t, 5, b1)
        raise AssertionError("out-of-order batch accepted")
    except ValueError:
        pass


def test_donor_totals_count_each_payment_once(spark, tmp_path):
    t = str(tmp_path / "donors")
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    merge.apply_donor_batch(spark, t, 0, batch(spark, [(1, 10, d1, 5.0), (2, 10, None, None), (9, None, d1, 1.0)]))
    merge.apply_donor_batch(spark, t, 1, batch(spark, [(1, 10, d1, 5.0), (3, 10, d2, 2.5), (3, 10, d2, 2.5)]))
    merge.apply_donor_batch(spark, t, 1, batch(spark, [(1, 10, d1, 5.0), (3, 10, d2, 2.5)]))
    rows = merge.donor_totals_table(spark, t).collect()
    assert [(r.user_id, r.total_donations, r.transaction_count, r.first_date, r.last_date) for r in rows] == [(10, 7.5, 2, d1, d2)]


def test_stream_restart_counts_each_payment_once(spark, tmp_path):
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    log = streams.UpdateLog(spark, str(tmp_path / "result"), ["day"])
    d = dt.datetime(2024, 1, 1, 10)
    late = dt.datetime(2023, 6, 1, 10)  # a full half-year late: still counted
    batch(spark, [(1, 10, d, 5.0), (2, 11, d, None), (3, None, None, 4.0)]).write.parquet(f"{src}/a")
    streams.run_update_stream(streams.daily_totals_updates(streams.payment_stream(spark, src)), log, ckpt)
    batch(spark, [(1, 10, d, 5.0), (4, 12, late, 2.0)]).write.parquet(f"{src}/b")
    streams.run_update_stream(streams.daily_totals_updates(streams.payment_stream(spark, src)), log, ckpt)
    got = {str(r.day): (r.total_amount, r.payment_count) for r in streams.daily_totals_result(log).collect()}
    assert got == {"2024-01-01": (5.0, 2), "2023-06-01": (2.0, 1)}


def test_stream_state_lies_outside_the_heap(spark, tmp_path):
    src, ckpt = str(tmp_path / "src"), tmp_path / "ckpt"
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    batch(spark, [(1, 10, dt.datetime(2024, 1, 1, 10), 5.0)]).write.parquet(src)
    log = streams.UpdateLog(spark, str(tmp_path / "result"), ["month", "user_id"])
    streams.run_update_stream(streams.month_donor_updates(streams.payment_stream(spark, src)), log, str(ckpt))
    assert "RocksDBStateStoreProvider" in (ckpt / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_jobs_resume_into_the_same_folder(spark, data_root, tmp_path):
    from donorlens.plans import jobs

    out = str(tmp_path / "retention")
    first = jobs.retention_cohort_job(spark, str(data_root / "sf0.01"), out)
    again = jobs.retention_cohort_job(spark, str(data_root / "sf0.01"), out)
    assert first.exceptAll(again).count() == 0 and again.count() == first.count() > 0
    csv_out = str(tmp_path / "export")
    a = jobs.result_csv_export(spark, str(data_root / "sf0.01"), csv_out)
    b = jobs.result_csv_export(spark, str(data_root / "sf0.01"), csv_out)
    assert a.exceptAll(b).count() == 0


def test_donor_and_monthly_streams_restart_without_double_counting(spark, tmp_path):
    d1, d2 = dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 2, 7, 9)
    first = [(1, 10, d1, 5.0), (2, 10, None, 2.0), (3, None, d1, 4.0), (4, 11, d2, None)]
    second = [(1, 10, d1, 5.0), (5, 11, d1, 1.5), (6, 10, d2, 3.0)]  # id 1 re-delivered

    def run(build, keys, label):
        src, ckpt = str(tmp_path / label / "src"), str(tmp_path / label / "ckpt")
        log = streams.UpdateLog(spark, str(tmp_path / label / "result"), keys)
        batch(spark, first).write.parquet(f"{src}/a")
        streams.run_update_stream(build(streams.payment_stream(spark, src)), log, ckpt)
        batch(spark, second).write.parquet(f"{src}/b")
        streams.run_update_stream(build(streams.payment_stream(spark, src)), log, ckpt)
        return log

    donors = {r.user_id: (r.total_donations, r.transaction_count, r.last_date)
              for r in streams.donor_totals_result(run(streams.donor_totals_updates, ["user_id"], "donors")).collect()}
    assert donors == {10: (10.0, 3, d2), 11: (1.5, 1, d2)}
    monthly = {str(r.month): (r.total_amount, r.donors, r.avg_payment)
               for r in streams.monthly_summary_from_cells(run(streams.month_donor_updates, ["month", "user_id"], "monthly")).collect()}
    assert monthly == {"2024-01-01": (10.5, 2, 3.5), "2024-02-01": (3.0, 2, 3.0)}


def test_jobs_refresh_when_parameters_or_input_change(spark, tmp_path):
    from donorlens.plans import jobs

    def payments(path, ids):
        batch(spark, [(i, i % 7, dt.datetime(2024, 1, 5, 10), 5.0) for i in ids]).write.parquet(path)

    data, out = tmp_path / "data", str(tmp_path / "out")
    payments(str(data / "payments.parquet"), range(20))
    sizes = [jobs.retention_cohort_job(spark, str(data), out, min_size=n).count() for n in (1, 500, 1)]
    assert sizes[0] == sizes[2] > 0 and sizes[1] == 0
    before = jobs.retention_cohort_job(spark, str(data), out, min_size=1).first().asDict()
    payments(str(data / "payments.parquet" / "more"), range(20, 27))
    for part in (data / "payments.parquet" / "more").glob("part-*"):
        part.rename(data / "payments.parquet" / f"more-{part.name}")
    after = jobs.retention_cohort_job(spark, str(data), out, min_size=1).first().asDict()
    assert before == after  # the new payments are of the same donors and month
    assert len(list((tmp_path / "out" / "_runs" / "retention").glob("[0-9]*"))) == 4


def test_job_resumes_after_a_stop_in_the_middle_of_a_write(spark, tmp_path):
    from donorlens.plans.runs import JobRun, current_output

    out = str(tmp_path / "out")
    half = tmp_path / "out" / "table" / "half-written"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_text("cut off")  # made up: what a stopped writer may leave
    run = JobRun(spark, str(tmp_path), out, "job")
    assert run.save("table", spark.range(3)).count() == 3
    assert JobRun(spark, str(tmp_path), out, "job").finished("table").count() == 3
    assert JobRun(spark, str(tmp_path), out, "job", other=1).finished("table") is None
    assert current_output(spark, out, "table").startswith(f"{out}/table/")


def test_stream_replays_a_batch_that_was_written_but_not_committed(spark, tmp_path):
    src, ckpt = str(tmp_path / "src"), tmp_path / "ckpt"
    log = streams.UpdateLog(spark, str(tmp_path / "result"), ["day"])
    batch(spark, [(1, 10, dt.datetime(2024, 1, 1), 5.0)]).write.parquet(f"{src}/a")
    streams.run_update_stream(streams.daily_totals_updates(streams.payment_stream(spark, src)), log, str(ckpt))
    for name in ("0", ".0.crc"):
        (ckpt / "commits" / name).unlink()  # as if the stream had stopped before its own commit
    batch(spark, [(2, 10, dt.datetime(2024, 1, 1), 7.0)]).write.parquet(f"{src}/b")
    streams.run_update_stream(streams.daily_totals_updates(streams.payment_stream(spark, src)), log, str(ckpt))
    assert [(r.total_amount, r.payment_count) for r in streams.daily_totals_result(log).collect()] == [(12.0, 2)]
    with pytest.raises(ValueError, match="another checkpoint"):
        streams.run_update_stream(streams.daily_totals_updates(streams.payment_stream(spark, src)), log, str(tmp_path / "new"))
