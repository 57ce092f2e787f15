"""Tables that persist training state for downstream jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.json import to_json_document
from thermocast.sources.inputs import Inputs
from thermocast.sources.paths import join_path
from thermocast.sources.schemas import (
    FITTED_MODEL_SCHEMA,
    INPUT_SCHEMAS,
    SUMMARY_DOCUMENT_SCHEMA,
    TREES_TYPE,
)
from thermocast.sources.store import Table
from thermocast.sources.workspace import resolve_output_folder

# The store allocates run IDs above this value to avoid collisions with the input run log.
_MAX_EXTERNAL_RUN_ID = 10**15

# Model names are unique within a series. The best model is determined at read time.
_MODEL_KEY = ["series_id", "model_name"]

# Write null fields explicitly in JSON output.
_JSON_OPTIONS = {"ignoreNullFields": "false"}

# Rows containing tree ensembles are large. Small row groups limit per-task memory usage on read.
_MODEL_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "8",
    "parquet.page.size.row.check.max": "8",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class ModelStore:
    """Training state stored in ``store_dir``, or in a new folder on shared storage by default.

    The latest session for a series replaces that series' previous state.
    """

    def __init__(self, spark: SparkSession, store_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, store_dir)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return join_path(self.folder, name)

    @cached_property
    def frames(self) -> Table:
        """Snapshot of each series' history when its models were trained or loaded, ordered by ``row_no``."""
        schema = "series_id BIGINT, session_id STRING, row_no BIGINT, month_start DATE, anomaly DOUBLE, co2 DOUBLE"
        return Table(self.spark, self.path("frames"), schema, key=["series_id"])

    @cached_property
    def models(self) -> Table:
        """Fitted and loaded models. The schema is a superset of the ``saved_models`` input schema."""
        schema = f"model_id BIGINT, session_id STRING, saved_at TIMESTAMP_NTZ, {FITTED_MODEL_SCHEMA}, trees {TREES_TYPE}"
        return Table(
            self.spark,
            self.path("models"),
            schema,
            key=_MODEL_KEY,
            options=_MODEL_OPTIONS,
        )

    @cached_property
    def test_predictions(self) -> Table:
        """Test set predictions from all sessions."""
        return Table(
            self.spark, self.path("test_predictions"), INPUT_SCHEMAS["test_predictions"]
        )

    @cached_property
    def scores(self) -> Table:
        """Test metrics per series and model."""
        schema = """series_id BIGINT, session_id STRING, model_name STRING, model_id BIGINT, n_train BIGINT,
            n_test BIGINT, epochs_trained INT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, noise_scale DOUBLE"""
        return Table(self.spark, self.path("scores"), schema, key=_MODEL_KEY)

    @cached_property
    def summaries(self) -> Table:
        """One JSON summary record per series and session, partitioned by session."""
        schema = f"""series_id BIGINT, session_id STRING, written_at TIMESTAMP_NTZ, document {SUMMARY_DOCUMENT_SCHEMA},
            session STRING"""
        layout = {
            "file_format": "json",
            "partition_by": ["session"],
            "options": _JSON_OPTIONS,
        }
        return Table(
            self.spark,
            self.path("summaries"),
            schema,
            key=["series_id", "session_id"],
            **layout,
        )

    @cached_property
    def runs(self) -> Table:
        """The training run log."""
        return Table(self.spark, self.path("runs"), INPUT_SCHEMAS["training_runs"])

    @cached_property
    def registry(self) -> Table:
        """Model versions and their stages."""
        schema = f"{INPUT_SCHEMAS['model_versions']}, model_name STRING"
        return Table(self.spark, self.path("registry"), schema, key=["version_id"])

    @cached_property
    def markers(self) -> Table:
        """One JSON production marker per series that was promoted without the registry."""
        schema = "series_id BIGINT, summary_id BIGINT, best_model_name STRING, rmse DOUBLE, promoted_at STRING"
        layout = {"file_format": "json", "options": _JSON_OPTIONS}
        return Table(
            self.spark, self.path("markers"), schema, key=["series_id"], **layout
        )

    @cached_property
    def last_session(self) -> Table:
        """A single row identifying the most recently started training session, used to resume an interrupted job."""
        return Table(
            self.spark,
            self.path("last_session"),
            "session_id STRING, purpose STRING, is_finished BOOLEAN",
        )

    def save_models(
        self, models: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``models`` and return the stored rows. Missing columns are filled with nulls."""
        existing_columns = set(models.columns)
        null_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.models.schema
            if field.name not in existing_columns
        }
        return self.models.upsert(models.withColumns(null_columns), label, replacing)

    def taken_run_ids(self) -> DataFrame:
        """Return every ``run_id`` in the run log or registry, plus the highest ID reserved for external logs."""
        reserved = self.spark.sql(f"SELECT {_MAX_EXTERNAL_RUN_ID}L AS run_id")
        return reserved.union(self.runs.read().select("run_id")).union(
            self.registry.read().select("run_id")
        )

    def as_inputs(self, folder: str | None = None) -> Inputs:
        """Return a snapshot of the store as a source for other jobs, falling back to ``folder`` for other tables.

        In addition to the input tables produced by training, this exposes ``frames`` as ``months``,
        and the history of all sessions as ``model_archive`` and ``month_archive``.
        """
        archive = self.models.read_all_changes()
        best_model_exprs = (
            "run_tags['session_id'] AS session_id",
            "run_tags['best_model'] AS model_name",
        )
        best_models = (
            self.runs.read()
            .filter("parent_run_id IS NULL")
            .selectExpr("run_id", "series_id", *best_model_exprs)
        )
        markers = self.markers.read().withColumn(
            "promoted_at", F.col("promoted_at").cast("timestamp_ntz")
        )
        documents = self.summaries.read().select(
            F.xxhash64("series_id", "session_id").alias("summary_id"),
            "series_id",
            "written_at",
            to_json_document("document").alias("summary_json"),
        )
        tables = {
            "months": (self.frames, self.frames.read()),
            "saved_models": (self.models, self.models.read()),
            "month_archive": (self.frames, self.frames.read_all_changes()),
            "model_archive": (self.models, archive),
            "run_models": (
                self.models,
                archive.hint("merge").join(best_models, [*_MODEL_KEY, "session_id"]),
            ),
            "production_markers": (self.markers, markers.drop("summary_id")),
            "test_predictions": (self.test_predictions, self.test_predictions.read()),
            "summary_docs": (self.summaries, documents),
            "training_runs": (self.runs, self.runs.read()),
            "model_versions": (self.registry, self.registry.read().drop("model_name")),
        }
        existing_tables = {
            name: df for name, (table, df) in tables.items() if table.exists()
        }
        if not existing_tables:
            raise ValueError(f"{self.folder} holds no model store")
        return Inputs(folder, existing_tables)
