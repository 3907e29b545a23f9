"""End-to-end CLI tests, starting from downloaded price files."""

import inspect
import os
import signal
from pathlib import Path

import pandas as pd
import pytest

from barflow import cli
from barflow.plans.ingest import import_price_files
from barflow.sources.scratch import checkpoint


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_downloaded_files_are_imported_and_profiled(tmp_path):
    downloads_dir = tmp_path / "downloads"
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    downloads_dir.mkdir()
    for symbol in ("^IDX", "A.B", "C+"):
        text = "Date,Open,High,Low,Close,Adj Close,Volume\r\n2023-03-01,1,2,0.5,1.5,1.5,10\r\n"
        (downloads_dir / f"{symbol}.csv").write_text(text)

    cli.main(
        ["import_price_files", "--input", str(downloads_dir), "--output", data_dir]
    )
    cli.main(["csv_schema_report", "--input", data_dir, "--output", str(output_dir)])
    cli.main(["returns_and_ranges", "--input", data_dir, "--output", str(output_dir)])

    assert (
        list(pd.read_parquet(output_dir / "returns_and_ranges")["price_range"])
        == [1.5] * 3
    )
    volume_report = pd.read_parquet(output_dir / "csv_schema_report").query(
        "column_name == 'volume'"
    )
    assert dict(
        zip(volume_report["symbol"], volume_report["inferred_type"])
    ) == dict.fromkeys(["^IDX", "A.B", "C+"], "bigint")


def test_import_marks_latest_download_current_and_reports_rejected_input(
    spark, tmp_path
):
    # Synthetic downloads, ordered by modification time.
    header = "Volume,Date,Open,High,Low,Close\n"
    downloads = {
        "z/A B.csv": f"{header}7,2023-03-01,1,1,1,1\n7,2023-03-02,1,1,1,2",
        "a/A B.CSV": f"{header}7,2023-03-02,1,1,1,3\n\ncut,off",
        "a/B.csv": "<html>Not found</html>",
        "notes.txt": "hello",
    }
    for mtime, (name, text) in enumerate(downloads.items(), 1):
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (mtime, mtime))

    for _ in range(2):
        imported_df = import_price_files(spark, str(tmp_path / "in"), str(tmp_path))

    closes = sorted(imported_df.select("symbol", "close", "is_current").collect())
    assert closes == [("A B", 1, True), ("A B", 2, False), ("A B", 3, True)]
    bars = pd.read_parquet(tmp_path / "daily_bars.parquet").sort_values("row_id")
    assert list(bars["close"]) == [1, 2, 3]
    lines = pd.read_parquet(tmp_path / "daily_lines.parquet").sort_values("line_id")
    assert lines["line_text"].iloc[-1] == "2023-03-02,1,1,1,3,,7"
    (quarantined_row,) = pd.read_parquet(tmp_path / "quarantine").itertuples()
    assert quarantined_row.file_path.endswith("a/A B.CSV") and quarantined_row[-2:] == (
        4,
        "cut,off",
    )
    skipped_files = pd.read_parquet(tmp_path / "reports/skipped_files")
    assert sorted(skipped_files["status"]) == ["bad_header", "ignored"]


@pytest.mark.parametrize(
    "job", ["latest_session_bars", "import_price_files", "stream_poll_ingest"]
)
def test_job_cleans_up_only_its_own_scratch_data(spark, market, tmp_path, job):
    def list_checkpoint_files() -> set[Path]:
        return set(
            filter(
                Path.is_file, Path(spark.conf.get("spark.checkpoint.dir")).rglob("*")
            )
        )

    unrelated_df = checkpoint(spark.range(3))
    files_before = list_checkpoint_files()
    cli.main([job, "--input", market, "--output", str(tmp_path)])
    assert list_checkpoint_files() == files_before and unrelated_df.count() == 3


def test_stream_options_are_passed_to_job_and_sigterm_requests_stop(monkeypatch):
    calls, handlers = [], {}

    def fake_streaming_job(
        spark, data_dir, output_dir=None, pace=None, tape_goes_on=False
    ):
        """Record the arguments that the CLI passes to a streaming job."""
        calls.append((data_dir, output_dir, pace, tape_goes_on))

    monkeypatch.setattr(cli, "jobs", lambda: {"follow": fake_streaming_job})
    monkeypatch.setattr(signal, "signal", handlers.__setitem__)
    cli.main(["follow", "--input", "in", "--output", "out", "--live", "--tape-goes-on"])

    ((data_dir, output_dir, pace, tape_goes_on),) = calls
    assert (data_dir, output_dir, tape_goes_on) == ("in", "out", True)
    assert (pace.live, pace.refresh_seconds, pace.stop.is_set()) == (True, 60, False)
    handlers[signal.SIGTERM]()
    assert pace.stop.is_set()


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and inspect.getdoc(job) for name, job in cli.jobs().items()
    )
