"""End-to-end CLI tests, from raw CSV folders through training to forecasts and reports."""

import pytest

from tests.odd_tables import make_co2_file, make_temperature_file
from tests.support import read_json_lines, collect_tuples
from thermocast.cli import build_parser, main
from thermocast.jobs import JOBS
from thermocast.plans.ingestion import validate_input_files
from thermocast.sources.folders import read_series_folders
from thermocast.sources.inputs import Inputs


@pytest.fixture
def series_folders(tmp_path):
    """Create three series folders using the providers' file names. Series 3 has its CO2 file in the wrong folder."""
    for series_id, co2_dir in ((1, "data"), (2, "data"), (3, "legacy")):
        values = [i * series_id % 7 / 10 for i in range(40)]
        files = {
            "data/land+sea.csv": f"\ufeff{make_temperature_file(values)}",
            f"{co2_dir}/co2.csv": make_co2_file(40),
        }
        for name, text in files.items():
            path = tmp_path / "raw" / str(series_id) / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text, "utf-8")
    return tmp_path / "raw"


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a job, asserts that it succeeds and returns its exported rows."""

    def run_job(*args):
        export_dir = tmp_path_factory.mktemp("export") / "result"
        assert (
            main([*map(str, args), "--export", str(export_dir), "--format", "json"])
            == 0
        )
        return read_json_lines(export_dir, "*.json")

    return run_job


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize("job", ["rollback_production_versions", "upsert_observations"])
def test_rollback_and_upsert_require_cutoff_date(job, capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args([job, "--out-dir", "store"])
    assert "required" in capsys.readouterr().err


def test_file_in_wrong_folder_is_not_used_as_fallback(spark, series_folders):
    files_df = read_series_folders(
        spark, series_folders, temperature_path="data/land+sea.csv"
    )
    validation_df = validate_input_files(spark, Inputs(tables={"data_files": files_df}))
    assert validation_df.count() == 6
    assert collect_tuples(
        validation_df.filter("verdict != 'ok'").select("series_id", "file_path")
    ) == [(3, "data/co2.csv")]


@pytest.mark.parametrize(
    "job, table",
    [
        ("upsert_observations --received-since 2025-07-01", "monthly"),
        ("stream_current_observations", "current_months"),
    ],
)
def test_months_table_gives_same_lags_as_raw_observations(
    run, odd_dir, tmp_path, job, table
):
    def get_lag_features(*source_args):
        return sorted(
            sorted(row.items()) for row in run("calendar_lag_features", *source_args)
        )

    run(*job.split(), "--data-dir", odd_dir, "--out-dir", tmp_path)
    assert get_lag_features("--months-table", tmp_path / table) == get_lag_features(
        "--data-dir", odd_dir
    )


def test_months_table_with_duplicate_months_preserves_row_order(run, odd_dir, tmp_path):
    frame_rows = run(
        "build_frame_from_tables", "--data-dir", odd_dir, "--out-dir", tmp_path
    )
    anomalies = {
        (row["series_id"], row["row_no"]): row["anomaly"] for row in frame_rows
    }
    lag_rows = run(
        "lag_features", "--months-table", tmp_path / "frame", "--out-dir", tmp_path
    )
    assert len(lag_rows) == sum(row["row_no"] >= 12 for row in frame_rows) > 0
    assert all(
        row["lag_12"] == anomalies[row["series_id"], row["row_no"]] for row in lag_rows
    )


def test_files_per_batch_option_sets_micro_batch_size(run, odd_dir, tmp_path):
    assert run(
        "stream_current_observations",
        "--data-dir",
        odd_dir,
        "--out-dir",
        tmp_path,
        "--files-per-batch",
        2,
    )
    assert len(list(tmp_path.glob("current_months/*"))) == 2


@pytest.mark.usefixtures("spark")
def test_exit_statuses(odd_dir, tmp_path, capsys):
    dir_args = ["--data-dir", odd_dir, "--out-dir", str(tmp_path)]
    assert main(["quality_gate_verdicts", *dir_args, "--show", "1"]) == 0
    assert "rmse_source" in capsys.readouterr().out
    assert main(["quality_gate_verdicts", *dir_args, "--strict"]) == 1
    assert main(["forecast_best_saved_model", *dir_args, "--months-ahead", "301"]) == 2
    assert main(["dataset_summary"]) == 2
    assert main(["dataset_summary", "--data-dir", str(tmp_path)]) == 2
    assert main(["dataset_summary", "--from-store", str(tmp_path / "absent")]) == 2
    assert "holds no model store" in capsys.readouterr().err
