"""Write streams to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from thermocast.sources.store import Table


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval. If ``every`` is set (e.g. ``"5 minutes"``), the stream runs until stopped."""

    files_per_batch: int = 10_000
    every: str | None = None


def run_stream(
    stream: DataFrame,
    table: Table,
    pace: Pace,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``write_batch(batch_df, batch_label)`` for each micro-batch of ``stream``, checkpointing next to ``table``.

    ``write_batch`` must pass the label to every write to make it idempotent. A batch replayed
    after a restart then completes the missing writes and skips those already committed.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"batch_{batch_id}")
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{table.path}_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def filter_by_series(df: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Filter ``df`` to the series in ``series_ids``. For a small batch, Spark broadcasts the IDs instead of shuffling ``df``."""
    return df.join(series_ids, "series_id", "left_semi")


def run_incremental_series_stream(
    stream: DataFrame,
    state_table: Table,
    pace: Pace,
    *,
    combine: Callable[[DataFrame], DataFrame],
    derive: Callable[..., DataFrame],
    results_path: str,
    static: Sequence[DataFrame] = (),
) -> DataFrame:
    """Merge ``stream`` into ``state_table`` using ``combine``, then store and return ``derive(state rows, *static)``.

    ``derive`` must process each series independently, because a micro-batch recomputes only the affected series.
    """
    results_table = Table(
        state_table.spark,
        results_path,
        derive(state_table.read(), *static).schema,
        key=["series_id"],
    )

    def refresh_results(batch_df: DataFrame, batch_label: str) -> None:
        changed_rows = state_table.merge(batch_df, combine, batch_label)
        affected_series = changed_rows.select("series_id").distinct()
        if state_table.current_labels() == [batch_label]:
            # On the first batch, the changed rows are the entire state, so no lookup is needed.
            batch_results = derive(changed_rows, *static)
        else:
            batch_results = derive(
                state_table.lookup(affected_series),
                *(filter_by_series(static_df, affected_series) for static_df in static),
            )
        results_table.upsert(batch_results, batch_label, replacing=affected_series)

    run_stream(stream, state_table, pace, refresh_results)
    return results_table.read()
