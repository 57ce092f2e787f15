"""Test helpers for writing small input tables and comparing results with expected rows or SQL."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from thermocast.sources.store import Table

BIGINT = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
DATE, TIME = pa.date32(), pa.timestamp("us")
NODE_TYPE = pa.struct(
    {"feature": INT, "threshold": DOUBLE, "lo": INT, "hi": INT, "leaf": DOUBLE}
)
DOUBLE_LIST = pa.list_(DOUBLE)
LAYER_TYPE = pa.struct({"kernel": pa.list_(DOUBLE_LIST), "bias": DOUBLE_LIST})
NETWORK_FIELDS = dict(
    input_means=DOUBLE_LIST, input_deviations=DOUBLE_LIST, layers=pa.list_(LAYER_TYPE)
)
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

TABLE_SCHEMAS = {
    "series_catalog": dict(
        series_id=BIGINT, series_name=TEXT, region_name=TEXT, site_id=BIGINT
    ),
    "data_files": dict(
        file_id=BIGINT,
        series_id=BIGINT,
        file_path=TEXT,
        received_at=TIME,
        file_text=TEXT,
    ),
    "temp_matrix": dict(row_id=BIGINT, series_id=BIGINT, obs_year=INT)
    | {f"m_{name.lower()}": TEXT for name in MONTHS},
    "co2_monthly": dict(
        row_id=BIGINT, site_id=BIGINT, obs_year=INT, obs_month=INT, average=DOUBLE
    ),
    "observations": dict(obs_id=BIGINT, series_id=BIGINT, month_start=DATE)
    | dict(anomaly=DOUBLE, co2=DOUBLE, received_at=TIME),
    "saved_models": dict(
        model_id=BIGINT,
        series_id=BIGINT,
        model_name=TEXT,
        saved_at=TIME,
        test_rmse=DOUBLE,
    )
    | dict(
        noise_scale=DOUBLE,
        intercept=DOUBLE,
        weights=pa.list_(DOUBLE),
        trees=pa.list_(pa.list_(NODE_TYPE)),
    ),
    "saved_networks": dict(network_id=BIGINT, series_id=BIGINT, model_name=TEXT)
    | NETWORK_FIELDS,
    "run_models": dict(
        run_id=BIGINT,
        series_id=BIGINT,
        session_id=TEXT,
        model_name=TEXT,
        test_rmse=DOUBLE,
    )
    | dict(
        noise_scale=DOUBLE,
        intercept=DOUBLE,
        weights=DOUBLE_LIST,
        trees=pa.list_(pa.list_(NODE_TYPE)),
    )
    | NETWORK_FIELDS,
    "production_markers": dict(
        series_id=BIGINT, best_model_name=TEXT, rmse=DOUBLE, promoted_at=TIME
    ),
    "forecast_responses": dict(series_id=BIGINT, response_json=TEXT),
    "test_predictions": dict(
        series_id=BIGINT, session_id=TEXT, model_name=TEXT, month_start=DATE
    )
    | dict(actual=DOUBLE, prediction=DOUBLE),
    "training_runs": dict(
        run_id=BIGINT,
        parent_run_id=BIGINT,
        series_id=BIGINT,
        run_name=TEXT,
        run_status=TEXT,
    )
    | dict(started_at=TIME, ended_at=TIME)
    | dict(
        run_params=pa.map_(TEXT, TEXT),
        run_metrics=pa.map_(TEXT, DOUBLE),
        run_tags=pa.map_(TEXT, TEXT),
    ),
    "model_versions": dict(
        version_id=BIGINT,
        series_id=BIGINT,
        registry_name=TEXT,
        version_text=TEXT,
        run_id=BIGINT,
    )
    | dict(stage_name=TEXT, created_at=TIME),
    "summary_docs": dict(
        summary_id=BIGINT, series_id=BIGINT, written_at=TIME, summary_json=TEXT
    ),
    "forecast_requests": dict(request_id=BIGINT, series_id=BIGINT, requested_at=TIME)
    | dict(months_ahead=INT, model_name=TEXT),
    "service_calls": dict(
        call_id=BIGINT, series_id=BIGINT, called_at=TIME, deployment=TEXT, route=TEXT
    )
    | dict(http_status=INT, latency_ms=DOUBLE),
    "events": dict(event_id=BIGINT, ts=TIME, value=DOUBLE),
}


def write_input(data_dir, table_name, rows):
    """Append ``rows`` (tuples in column order) to an input table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name]))
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)
    return str(data_dir)


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(TABLE_SCHEMAS[table_name])
    ).to_pylist()


def read_json_lines(directory, pattern):
    """Parse the UTF-8 JSON Lines files in ``directory`` that match a glob pattern."""
    return [
        json.loads(line)
        for file in Path(directory).glob(pattern)
        for line in file.read_text("utf-8").splitlines()
    ]


def collect_tuples(df):
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


@contextmanager
def failing_write(table_name, label=None, after_writing=False):
    """Inject a failure before or after writes to a stored table, optionally only for writes with ``label``."""
    original_write = Table._write

    def patched_write(table, df, kind, write_label):
        should_fail = table_name in (None, Path(table.path).name) and label in (
            None,
            write_label,
        )
        result = (
            original_write(table, df, kind, write_label)
            if after_writing or not should_fail
            else None
        )
        if should_fail:
            raise OSError("made-up crash")
        return result

    with patch.object(Table, "_write", patched_write):
        yield


def close(left, right):
    """Compare two values recursively, with a tolerance for floating-point error."""
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            close(left[key], right[key]) for key in left
        )
    return left == right


def assert_rows_equal(df, expected):
    """Assert that the DataFrame's rows match the expected tuples, ignoring order and floating-point error."""
    has_double = ["double" in dtype for _, dtype in df.dtypes]

    def sort_key(row):
        return [
            repr(value)
            for _, value in sorted(zip(has_double, row), key=lambda pair: pair[0])
        ]

    actual, expected = sorted(collect_tuples(df), key=sort_key), sorted(
        map(tuple, expected), key=sort_key
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not close(actual_row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (found, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as formatted text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns and rows match the query result, which must not be empty."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert expected.num_rows
    assert_rows_equal(df, collect_tuples(expected))
