"""Check that code paths for large or skewed data preserve results and that physical plans are scalable."""

import random
import re
import subprocess
import sys
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import HEADER, BOUNDARY_TIMESTAMPS, month
from tests.support import assert_matches_sql, get_physical_plan, write_input
from tests.test_against_sql import EXPECTED_SQL
from thermocast.operators import deliveries, ordering
from thermocast.operators.skew import join_skewed
from thermocast.plans import (
    evaluation,
    features,
    forecasts,
    ingestion,
    linear,
    observations,
    release,
    tracking,
)
from thermocast.sources.inputs import read_input


@pytest.mark.parametrize(
    "job",
    [
        ingestion.build_frame_from_tables,
        features.long_series_lags_split,
        observations.training_data_as_of_versions,
        release.register_best_models,
        tracking.metric_drift_report,
    ],
)
def test_splitting_keys_across_partitions_preserves_results(
    spark, odd_dir, configure, monkeypatch, job
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(ordering, "_has_oversized_key", lambda df, key: True)
    monkeypatch.setattr(ordering, "LAG_BLOCK_ROWS", 5)
    assert_matches_sql(job(spark, odd_dir), EXPECTED_SQL[job], odd_dir)


def test_row_numbering_splits_only_skewed_keys(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(90_000).selectExpr(
        "id", "id % 100 AS even", "if(id % 3 = 0, -1, id % 100) AS skewed"
    )
    assert "Window" in get_physical_plan(
        ordering.number_rows_by_key(df, "even", ["id"])
    )
    hot_key_df = ordering.number_rows_by_key(df, "skewed", ["id"]).filter("skewed = -1")
    assert "Window" not in get_physical_plan(hot_key_df)
    assert hot_key_df.filter("position = id DIV 3").count() == 30_000


@pytest.mark.parametrize("min_split_rows", [10, 10_000])
def test_as_of_training_data_with_many_versions_and_revisions(
    spark, tmp_path, monkeypatch, min_split_rows
):
    monkeypatch.setattr(ordering, "MIN_SPLIT_ROWS", min_split_rows)
    rng = random.Random(0)

    def sample_timestamp():
        return datetime(2025, 1, 1) + timedelta(hours=int(rng.random() ** 4 * 500))

    values = [0.1, 0.7, -2.5, None]
    revisions = [
        (
            i,
            i % 3,
            month(rng.randrange(6)),
            rng.choice(values),
            400.0,
            sample_timestamp(),
        )
        for i in range(2000)
    ]
    versions = [
        (i, i % 2, "anomaly_model", str(i + 1), None, "None", sample_timestamp())
        for i in range(300)
    ]
    versions += [
        (i, 2, "anomaly_model", str(i), None, "None", datetime(2025, 1, 2))
        for i in range(300, 340)
    ]
    write_input(tmp_path, "observations", revisions)
    write_input(tmp_path, "model_versions", versions)
    job = observations.training_data_as_of_versions
    assert_matches_sql(job(spark, tmp_path), EXPECTED_SQL[job], tmp_path)


def test_duplicate_year_join_fanout_is_spread_across_partitions(spark, tmp_path):
    temperature_lines = [HEADER, *("2000" + f",{copy}" * 12 for copy in range(400))]
    co2_lines = [
        "year,month,average",
        *(f"2000,{i + 1},{copy}" for copy in range(400) for i in range(12)),
    ]
    files = enumerate(
        {"data/temperature.csv": temperature_lines, "data/co2.csv": co2_lines}.items()
    )
    write_input(
        tmp_path,
        "data_files",
        [
            (i, 1, path, BOUNDARY_TIMESTAMPS[0], "\n".join(lines))
            for i, (path, lines) in files
        ],
    )
    monthly_df = deliveries.join_monthly_values(
        deliveries.get_latest_files(read_input(spark, tmp_path, "data_files"))
    )
    assert get_physical_plan(monthly_df).count(
        ") Exchange"
    ) == 1 and "In(file_path" in get_physical_plan(monthly_df)

    correctly_numbered_count = F.expr(
        "count_if(row_no = (obs_month - 1) * 160000 + anomaly * 400 + co2) AS n_in_place"
    )
    partition_counts = (
        deliveries.build_monthly_frame(monthly_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), correctly_numbered_count)
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == sum(row.n_in_place for row in partition_counts)
        == 12 * 400 * 400
    )
    assert max(row.n_in_place for row in partition_counts) < 12 * 400 * 400 / 4


def test_skew_join_splits_hot_key_when_joined_to_its_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        join_skewed(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("value", "count")
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_revisions_are_aggregated_before_shuffle_and_features_share_one_window(
    spark, sample_dir
):
    plan = get_physical_plan(features.chronological_split(spark, sample_dir))
    operators = re.findall(
        r"^\(\d+\) (Exchange|SortAggregate|Window)$", plan, re.MULTILINE
    )
    assert operators == [
        "SortAggregate",
        "Exchange",
        "SortAggregate",
        "Exchange",
        "Window",
    ]
    assert "remark" not in plan


def test_fitting_and_forecasting_reuse_exchange(spark, odd_dir):
    result_df = linear.linear_recursive_forecast(spark, odd_dir)
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_metrics_use_single_shuffle(spark, sample_dir):
    assert (
        len(
            re.findall(
                r"\) Exchange",
                get_physical_plan(evaluation.prediction_metrics(spark, sample_dir)),
            )
        )
        == 1
    )


def test_trees_are_not_broadcast_and_are_pruned_when_unused(spark, sample_dir):
    result_df = forecasts.forecast_all_saved_models(spark, sample_dir, months_ahead=1)
    result_df.collect()
    assert "Broadcast" not in get_physical_plan(result_df)
    assert "trees" not in get_physical_plan(
        observations.stale_models(spark, sample_dir)
    )


def test_model_name_filter_is_pushed_down_and_python_udf_runs_once(spark, sample_dir):
    plan = get_physical_plan(
        forecasts.noisy_forecast(spark, sample_dir, model_name="Decision Tree")
    )
    assert "EqualTo(model_name,Decision Tree)" in plan
    assert re.findall(r"\) (\w*Python\w*)", plan) == ["ArrowEvalPython"]
