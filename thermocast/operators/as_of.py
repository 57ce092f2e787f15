"""Compute point-in-time summaries of each series' history for any number of probe times.

A series may have both many revisions and many probes, so the two are never joined directly.
Each revision is assigned the range of probe positions for which it was current. As in a segment
tree, ranges are aggregated in aligned blocks of 1, 2, 4, ... positions, and each probe sums the
one block per level that contains it. Work per row is logarithmic in the number of probes per series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.operators.history import (
    IS_USABLE,
    MONTH_KEY,
    REVISION_ORDER,
    nullify_non_finite,
)
from thermocast.operators.ordering import number_rows_by_key
from thermocast.operators.skew import join_skewed, get_latest_by_key
from thermocast.sources.workspace import materialize


def _rank_probe_times(probes: DataFrame, probe_id_col: str) -> DataFrame:
    """Add each probe's ``position`` in its series, the series' probe count, and the level of its root block."""
    counts = probes.groupBy("series_id").agg(F.count("*").alias("n_moments"))
    ranked_probes = number_rows_by_key(probes, "series_id", ["moment", probe_id_col])
    top_level = F.expr("if(n_moments = 1, 0, length(bin(n_moments - 1)))")
    return join_skewed(ranked_probes, counts, ["series_id"]).withColumn(
        "top_level", top_level
    )


def _assign_first_visible_position(
    observations: DataFrame, ranked_probes: DataFrame
) -> DataFrame:
    """Assign each observation the ``position`` of the first probe at or after its ``received_at``.

    This is the number of earlier probes: its rank among observations and probes, minus its rank among observations.
    """
    deduplicated = materialize(
        observations.select(*MONTH_KEY, *REVISION_ORDER, "anomaly", "co2").distinct()
    )
    arrivals = number_rows_by_key(deduplicated, "series_id", REVISION_ORDER).withColumn(
        "is_moment", F.lit(False)
    )
    probe_events = ranked_probes.selectExpr(
        "series_id", "moment AS received_at", "position", "true AS is_moment"
    )
    events = arrivals.unionByName(
        probe_events, allowMissingColumns=True
    ).withColumnRenamed("position", "own_place")
    ranked_events = number_rows_by_key(
        events, "series_id", ["received_at", "is_moment", "own_place"]
    )
    with_position = ranked_events.filter("NOT is_moment").withColumn(
        "position", F.expr("position - own_place")
    )
    series_bounds = ranked_probes.filter("position = 0").select(
        "series_id", "n_moments", "top_level"
    )
    return join_skewed(with_position, series_bounds, ["series_id"]).filter(
        "position < n_moments"
    )


def _aggregate_blocks(observations: DataFrame, ranked_probes: DataFrame) -> DataFrame:
    """Split each usable revision's validity range into aligned blocks of probe positions and aggregate by block."""
    visible = _assign_first_visible_position(
        nullify_non_finite(observations), ranked_probes
    )
    revisions = get_latest_by_key(
        visible,
        [*MONTH_KEY, "position"],
        REVISION_ORDER,
        ["anomaly", "co2", "top_level"],
    )
    replaced_at = F.lead("position").over(
        Window.partitionBy(*MONTH_KEY).orderBy("position")
    )
    # At each level, [first, stop) are the blocks fully inside the range. Keep those at an odd boundary,
    # since their parent block is not fully inside it.
    return (
        revisions.withColumn(
            "until", F.coalesce(replaced_at, F.expr("shiftleft(1L, top_level)"))
        )
        .filter(IS_USABLE)
        .selectExpr("*", "explode(sequence(0, top_level)) AS level")
        .selectExpr(
            "*",
            "shiftright(position - 1, level) + 1 AS first",
            "shiftright(until, level) AS stop",
        )
        .filter("first < stop")
        .selectExpr(
            "*",
            "stack(2, first, getbit(first, 0), stop - 1, getbit(stop, 0)) AS (block, at_odd_edge)",
        )
        .filter("at_odd_edge = 1")
        .groupBy("series_id", "level", "block")
        .agg(
            F.count("*").alias("n_months"),
            F.max("month_start").alias("last_month"),
            F.sum("anomaly").alias("anomaly_sum"),
            F.sum("co2").alias("co2_sum"),
        )
    )


def history_as_of(
    observations: DataFrame, probes: DataFrame, probe_id_col: str, as_of_col: str
) -> DataFrame:
    """Return the row count, last month and means of each probe's series, using data received by ``as_of_col``."""
    ranked_probes = materialize(
        _rank_probe_times(
            probes.selectExpr(probe_id_col, "series_id", f"{as_of_col} AS moment"),
            probe_id_col,
        )
    )
    probe_blocks = ranked_probes.selectExpr(
        "*", "explode(sequence(0, top_level)) AS level"
    ).selectExpr(
        probe_id_col, "series_id", "level", "shiftright(position, level) AS block"
    )
    return (
        join_skewed(
            probe_blocks,
            _aggregate_blocks(observations, ranked_probes),
            ["series_id", "level", "block"],
            "left",
        )
        .groupBy(probe_id_col, "series_id")
        .agg(
            F.expr("coalesce(sum(n_months), 0) AS n_rows"),
            F.expr("max(last_month) AS end_month"),
            F.expr("sum(anomaly_sum) / sum(n_months) AS temperature_mean"),
            F.expr("sum(co2_sum) / sum(n_months) AS co2_mean"),
        )
    )
