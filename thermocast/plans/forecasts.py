"""Batch inference jobs that score and forecast with saved models, without training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators import (
    forecasting,
    outlooks,
    registry,
    requests,
    responses,
    scoring,
)
from thermocast.operators.features import build_modelling_rows
from thermocast.operators.skew import repartition_by_series
from thermocast.operators.trend import check_horizon
from thermocast.plans.reading import read_history, read_run_models
from thermocast.settings import (
    MAX_HORIZON,
    RANDOM_FOREST,
    REGISTRY_NAME,
    SEED,
    SHORT_HORIZON,
)
from thermocast.sources.inputs import (
    Source,
    read_input,
    read_optional_input,
    get_supplied_table,
)
from thermocast.sources.store import save, save_with_rejects
from thermocast.sources.workspace import (
    LARGE_ROW_WRITE_OPTIONS,
    materialize,
    resolve_output_folder,
    run_concurrent_writes,
)


def _read_selected_models(
    spark: SparkSession, source: Source, model_name: str | None
) -> DataFrame:
    """Read the named or best model for each series, with the best model's noise scale."""
    models = read_input(spark, source, "saved_models")
    scoring.check_model_name(models, model_name, always_known=())
    return scoring.select_models_with_best_noise_scale(models, model_name)


def _forecast_with_history(
    spark: SparkSession,
    source: Source,
    months_ahead: int,
    model_name: str | None,
    noise_seed: int | None,
) -> DataFrame:
    origins = outlooks.compute_origins_with_history(read_history(spark, source))
    return forecasting.with_forecast_path(
        _read_selected_models(spark, source, model_name),
        origins,
        months_ahead,
        noise_seed,
    )


# Documents repeat their JSON keys for every month, so exports above this size are worth compressing.
MAX_PLAIN_EXPORT_BYTES = 64 << 20

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def save_responses(documents: DataFrame, folder: str) -> DataFrame:
    """Write response documents to the ``responses`` table, and as JSON Lines to ``response_files``.

    The JSON Lines files are gzipped if the total document size exceeds ``MAX_PLAIN_EXPORT_BYTES``.
    """
    saved_responses = save(
        documents, f"{folder}/responses", compression="zstd", **LARGE_ROW_WRITE_OPTIONS
    )
    [n_bytes] = saved_responses.agg(F.sum(F.octet_length("response_json"))).first()
    options = _FAST_GZIP if (n_bytes or 0) > MAX_PLAIN_EXPORT_BYTES else {}
    json_line = F.format_string(
        '{"series_id":%s,"response":%s}', "series_id", "response_json"
    )
    save(
        saved_responses.select(json_line.alias("value")),
        f"{folder}/response_files",
        file_format="text",
        **options,
    )
    return saved_responses


def _read_origins(spark: SparkSession, source: Source) -> DataFrame:
    return forecasting.compute_origins(read_history(spark, source))


def score_saved_models(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Score every saved model one step ahead on its series' current test set.

    Writes ``scored``.
    """
    test_rows = build_modelling_rows(
        repartition_by_series(read_history(spark, source))
    ).filter("NOT is_train")
    scored = scoring.score(test_rows, read_input(spark, source, "saved_models"))
    return save(scored, f"{resolve_output_folder(spark, out_dir)}/scored")


def forecast_best_saved_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    months_ahead: int = MAX_HORIZON,
    model_name: str | None = None,
) -> DataFrame:
    """Forecast every series with its best saved model, or with ``model_name`` if given.

    Writes ``forecasts``. Skipped series are written to ``forecasts_rejects`` with a reason.
    Raises an error if the horizon is out of range or no series has the named model.
    """
    check_horizon(months_ahead)
    models = read_input(spark, source, "saved_models")
    selected_models = scoring.select_models(models, model_name)
    origins = materialize(_read_origins(spark, source))
    steps = forecasting.forecast(selected_models, origins, months_ahead)
    return save_with_rejects(
        steps.select(
            "series_id", "step_no", "month_start", "model_name", "co2", "forecast"
        ),
        forecasting.find_unforecastable_series(models, origins, model_name),
        f"{resolve_output_folder(spark, out_dir)}/forecasts",
    )


def forecast_production_models(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    months_ahead: int = SHORT_HORIZON,
    registry_name: str = REGISTRY_NAME,
) -> DataFrame:
    """Forecast every series with its promoted model, so that promotion gates and rollbacks take effect.

    Uses the model from the Production version's run, falling back to the one named by the production marker,
    in which case ``version`` is null. Writes ``production_forecasts``. Promotions that cannot be served are
    written to ``unserved_versions`` with a ``reason`` of ``untraceable`` or ``short_history``.
    """
    check_horizon(months_ahead)
    output_folder = resolve_output_folder(spark, out_dir)
    registry_tables = (
        read_optional_input(spark, source, name)
        for name in ("model_versions", "production_markers")
    )
    promotions = registry.get_current_promotions(*registry_tables, registry_name)
    fallback_table = (
        "saved_models"
        if get_supplied_table(source, "model_archive") is None
        else "model_archive"
    )
    models = materialize(
        registry.resolve_promoted_models(
            promotions,
            read_run_models(spark, source),
            read_input(spark, source, fallback_table),
        )
    )
    origins = _read_origins(spark, source)
    if (month_archive := get_supplied_table(source, "month_archive")) is not None:
        origins = forecasting.fill_origins_from_archive(origins, models, month_archive)

    steps = forecasting.explode_forecast_paths(
        forecasting.with_forecast_path(models, origins, months_ahead), "version"
    )
    columns = [
        "series_id",
        "version",
        "model_name",
        "step_no",
        "month_start",
        "co2",
        "forecast",
    ]
    forecasts = save(steps.select(*columns), f"{output_folder}/production_forecasts")
    unserved = promotions.join(
        forecasts.filter("step_no = 1"), "series_id", "left_anti"
    )
    rejects = unserved.join(
        models.selectExpr("series_id", "'short_history' AS reason"), "series_id", "left"
    )
    save(
        rejects.fillna({"reason": "untraceable"}), f"{output_folder}/unserved_versions"
    )
    return forecasts


def forecast_saved_networks(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    months_ahead: int = SHORT_HORIZON,
) -> DataFrame:
    """Forecast with every saved neural network, scaling each step's inputs with its saved scaler statistics.

    Writes ``network_forecasts``. Networks missing those statistics are written to ``network_forecasts_rejects``.
    """
    networks = read_input(spark, source, "saved_networks")
    has_scaler = F.expr("input_means IS NOT NULL AND input_deviations IS NOT NULL")
    steps = forecasting.forecast(
        scoring.with_network(networks.filter(has_scaler)),
        _read_origins(spark, source),
        months_ahead,
    )
    return save_with_rejects(
        steps.select(
            "series_id", "model_name", "step_no", "month_start", "co2", "forecast"
        ),
        networks.filter(~has_scaler).select("network_id", "series_id", "model_name"),
        f"{resolve_output_folder(spark, out_dir)}/network_forecasts",
    )


def forecast_tail(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    months_ahead: int = MAX_HORIZON,
    model_name: str = RANDOM_FOREST,
    n_months: int = 12,
) -> DataFrame:
    """Return the last ``n_months`` of the named model's forecast.

    Writes ``forecast_tail``. Series that lack the model or enough history are written to ``forecast_tail_rejects``.
    """
    check_horizon(months_ahead)
    models = read_input(spark, source, "saved_models")
    scoring.check_model_name(models, model_name)
    origins = materialize(_read_origins(spark, source))
    steps = forecasting.forecast(
        models.filter(F.col("model_name") == model_name), origins, months_ahead
    )
    tail = steps.filter(F.col("step_no") > months_ahead - n_months)
    return save_with_rejects(
        tail.select(
            "series_id",
            "step_no",
            "month_start",
            "obs_year",
            "obs_month",
            "co2",
            "forecast",
        ),
        forecasting.find_unforecastable_series(models, origins, model_name),
        f"{resolve_output_folder(spark, out_dir)}/forecast_tail",
    )


def forecast_all_saved_models(
    spark: SparkSession, source: Source, *, months_ahead: int = SHORT_HORIZON
) -> DataFrame:
    """Forecast with every saved model and compute the spread across models per series and step."""
    steps = forecasting.forecast(
        read_input(spark, source, "saved_models"),
        _read_origins(spark, source),
        months_ahead,
    )
    return outlooks.with_model_spread(
        steps.select("series_id", "model_name", "step_no", "month_start", "forecast")
    )


def noisy_forecast(
    spark: SparkSession,
    source: Source,
    *,
    months_ahead: int = MAX_HORIZON,
    model_name: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Forecast with seeded Gaussian noise, scaled to the best model's test residuals and propagated through the lags.

    The noise depends only on the seed, series and step, so results are reproducible.
    """
    steps = forecasting.forecast(
        _read_selected_models(spark, source, model_name),
        _read_origins(spark, source),
        months_ahead,
        seed,
    )
    return steps.select(
        "series_id", "step_no", "month_start", "model_name", "co2", "noise", "forecast"
    )


def forecast_noise_bands(
    spark: SparkSession,
    source: Source,
    *,
    months_ahead: int = SHORT_HORIZON,
    model_name: str | None = None,
    coverage: float = 0.9,
) -> DataFrame:
    """Estimate prediction intervals with the given ``coverage`` for each series.

    The intervals come from simulated noisy paths, so they widen as noise propagates through the lags.
    """
    models = _read_selected_models(spark, source, model_name)
    return forecasting.simulate_prediction_intervals(
        models, _read_origins(spark, source), months_ahead, coverage
    )


def history_with_forecast(
    spark: SparkSession,
    source: Source,
    *,
    months_ahead: int = MAX_HORIZON,
    model_name: str | None = None,
    noise_seed: int | None = None,
) -> DataFrame:
    """Return the forecast chart data: each series' observed anomalies followed by its forecast.

    ``segment_name`` holds the chart labels, ``Historique`` and ``Prévision``. Series that cannot be
    forecast are excluded. Set ``noise_seed`` to add noise as in ``noisy_forecast``.
    """
    return outlooks.concat_history_and_forecast(
        _forecast_with_history(spark, source, months_ahead, model_name, noise_seed)
    )


def regional_outlook(
    spark: SparkSession, source: Source, *, months_ahead: int = MAX_HORIZON
) -> DataFrame:
    """Aggregate observed and forecast anomalies by region and year.

    All months are weighted equally. Series without a region are grouped under a null region.
    """
    monthly_rows = history_with_forecast(spark, source, months_ahead=months_ahead)
    return outlooks.aggregate_by_region_year(
        monthly_rows, read_input(spark, source, "series_catalog")
    )


def forecast_response_json(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    months_ahead: int = SHORT_HORIZON,
    model_name: str | None = None,
    noise_seed: int | None = None,
) -> DataFrame:
    """Export each series' history and forecast as a JSON forecast response.

    Writes the ``responses`` table, and the same documents as JSON Lines to ``response_files``. Set
    ``noise_seed`` to add noise as in ``noisy_forecast``.
    """
    forecast_paths = _forecast_with_history(
        spark, source, months_ahead, model_name, noise_seed
    )
    return save_responses(
        outlooks.build_response_documents(forecast_paths),
        resolve_output_folder(spark, out_dir),
    )


def read_forecast_responses(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse stored response documents into dated rows, labelled ``Historique`` or ``Prévision``.

    Requires only the ``forecast_responses`` table. Writes ``response_rows``. Documents that are malformed
    or contain an invalid date produce no rows and are written to ``response_rows_rejects``.
    """
    parsed = materialize(
        responses.parse_responses(read_input(spark, source, "forecast_responses"))
    )
    rejects = parsed.filter("problem IS NOT NULL").drop("response")
    return save_with_rejects(
        responses.explode_responses(parsed),
        rejects,
        f"{resolve_output_folder(spark, out_dir)}/response_rows",
    )


def answer_forecast_requests(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    noise_seed: int | None = None,
) -> DataFrame:
    """Process queued requests in one batch: reject invalid ones with a reason and forecast the rest.

    The horizon defaults to the maximum, and the model to the series' best. ``outcome`` is
    ``bad_horizon``, ``no_state``, ``unknown_model``, ``short_history`` or ``ok``. Writes ``answers``,
    ``refused`` and ``requested_forecasts`` (the monthly rows). A request's forecast is the first
    ``months_used`` steps for its series and model. Set ``noise_seed`` to add noise as in ``noisy_forecast``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    models = read_input(spark, source, "saved_models")
    resolved_requests = materialize(
        requests.resolve_requests(
            read_input(spark, source, "forecast_requests").distinct(), models
        )
    )
    forecast_paths = materialize(
        requests.forecast_requested_paths(
            resolved_requests, models, _read_origins(spark, source), noise_seed
        )
    )
    steps = forecasting.explode_forecast_paths(forecast_paths).drop(
        "noise", "obs_year", "obs_month"
    )
    answers, _ = run_concurrent_writes(
        spark,
        lambda: save(
            requests.build_answers(resolved_requests, forecast_paths),
            f"{output_folder}/answers",
        ),
        lambda: save(steps, f"{output_folder}/requested_forecasts"),
    )
    save(
        answers.filter("outcome != 'ok'").drop(
            "last_month", "last_forecast", "mean_forecast"
        ),
        f"{output_folder}/refused",
    )
    return answers.drop("series_id", "requested_at")
