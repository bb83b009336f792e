from sigmaflow import schemas
from sigmaflow.sources import export_files

# Made-up exported files for the test: a reordered, capitalized header with a
# byte-order mark and carriage returns, a truncated line and a bad value.
PRICES = [
    "\ufeffdate,Close,High,Low,Open,Volume,log_return\r",
    "2024-01-02,101.5,102,100,100.5,1000,0.01\r",
    "2024-01-03,99,101,98,100,,-0.025\r",
    "2024-01-04,98",
    "2024-01-0x,98,99,97,98,10,0.0",
    "2024-01-05,abc,99,97,98,10,0.0",
    "",
]
FORECASTS = [
    "date,open,high,low,close,volume,log_return,forecasted_vol,omega,alpha,beta,refit_day,persistence",
    "2024-01-02,1,1,1,1,5,0.0,0.2,1e-6,0.1,0.85,TRUE,0.95",
    "2024-01-03,1,1,1,1,5,0.0,0.21,1e-6,0.1,0.85,maybe,0.95",
    "2024-01-04,1,1,1,1,5,0.0,0.22,1e-6,0.1,0.85,false,0.95",
    "2024-01-04,1,1,1,1,5,0.0,0.23,1e-6,0.1,0.85,,0.95",
]
NO_RETURN = ["date,close", "2024-01-02,5"]


def lines(spark):
    rows = []
    for fid, path, body in [(1, "landing/AAA/20240110/prices.csv", PRICES),
                            (2, "landing/AAA/20240105/prices.csv", PRICES[:3]),
                            (3, "landing/BBB/20240110/garch_forecasts.csv", FORECASTS),
                            (4, "landing/CCC/20240110/other.csv", NO_RETURN)]:
        rows += [(fid, path, i, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, schemas.EXPORT_LINES)


def test_prices_bind_by_header_name_and_latest_file_wins(spark):
    out = {(r.ticker, str(r.date)): r for r in export_files.price_export_load(lines(spark)).collect()}
    assert set(out) == {("AAA", "2024-01-02"), ("AAA", "2024-01-03")}  # quarantined lines load nothing
    first = out[("AAA", "2024-01-02")]
    assert (first.open, first.close, first.high, first.low, first.volume) == (100.5, 101.5, 102.0, 100.0, 1000)
    assert out[("AAA", "2024-01-03")].volume is None


def test_quarantine_reports_the_first_reason(spark):
    got = {(r.file_id, r.line_no): r.reason for r in export_files.export_line_quarantine(lines(spark)).collect()}
    assert got == {(1, 3): "field_count", (1, 4): "bad_date", (1, 5): "bad_value", (3, 2): "bad_value"}


def test_forecast_files_register_one_run_each(spark):
    fc, new_runs = export_files.forecast_export_load(lines(spark), next_run_id=10,
                                                     created_at="2027-01-01 00:00:00")
    rows = fc.orderBy("date").collect()
    # Of two lines with one date the last counts.
    assert [(r.run_id, r.ticker, r.forecasted_vol, r.refit_day) for r in rows] == [
        (10, "BBB", 0.2, True), (10, "BBB", 0.23, None)]
    run = new_runs.collect()
    assert len(run) == 1 and str(run[0].start_date) == "2024-01-02"


def test_returns_scan_rejects_files_without_log_return(spark):
    rows, rejected = export_files.returns_scan(lines(spark))
    assert [r.file_id for r in rejected.collect()] == [4]
    assert 4 not in {r.file_id for r in rows.collect()}


def test_files_on_disk_bind_headers_per_file(spark, scratch):
    import os
    base = scratch.replace("file:", "")
    # Two made-up price files whose headers order the columns differently.
    files = {
        "landing/AAA/20240110/prices.csv": "date,open,high,low,close,volume,log_return\n"
                                           "2024-01-02,1.5,2,1,1.8,10,0.01\n",
        "landing/BBB/20240110/prices.csv": "date,Close,High,Low,Open,Volume,log_return\r\n"
                                           "2024-01-02,1.8,2,1,1.5,10,0.01\r\n",
    }
    for rel, text in files.items():
        full = os.path.join(base, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            fh.write(text)
    lines = export_files.lines_from_files(spark, os.path.join(base, "landing"))
    rows = {r.ticker: r for r in export_files.price_export_load(lines).collect()}
    assert set(rows) == {"AAA", "BBB"}
    for r in rows.values():
        assert (r.open, r.close, r.high, r.low, r.volume) == (1.5, 1.8, 2.0, 1.0, 10)


def test_an_empty_forecast_file_registers_nothing(spark):
    rows = [(5, "landing/EEE/20240110/garch_forecasts.csv", 0, FORECASTS[0]),
            (5, "landing/EEE/20240110/garch_forecasts.csv", 1, "")]
    fc, new_runs = export_files.forecast_export_load(
        spark.createDataFrame(rows, schemas.EXPORT_LINES), next_run_id=3)
    assert fc.count() == 0 and new_runs.count() == 0
