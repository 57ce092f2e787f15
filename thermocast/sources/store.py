"""Versioned tables stored as standard Spark output folders, one per commit.

A table is a folder of numbered commits such as ``00000003-change-batch_7``. Commits are
atomic: each becomes visible only once Spark has written its ``_SUCCESS`` file. Files are
never overwritten or deleted, so a job can read a table while writing its next commit.
Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from thermocast.sources.paths import (
    exists,
    get_folder_size,
    join_path,
    list_descending,
    escape_glob,
)
from thermocast.sources.workspace import run_concurrent_writes

# To keep reads cheap, a table is compacted after MAX_CHANGES incremental commits. A keyed table is also
# compacted once the total size of its changes exceeds both its base commit size and MIN_REWRITE_BYTES.
MAX_CHANGES = 100
MIN_REWRITE_BYTES = 64 << 20

# Maximum number of values a lookup pushes down as an IN predicate. Larger lookups use a min/max range.
MAX_PUSHED_VALUES = 200

# Rows in keyed tables also carry a commit number and a tombstone flag.
# The key columns are recorded in the metadata of `_write`, so readers only need the table path.
_METADATA_SCHEMA = StructType(
    [StructField("_write", IntegerType()), StructField("_removed", BooleanType())]
)

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(full|change)(?:-([\w.-]+))?")


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:08d}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )


def _iter_commits_newest_first(
    spark: SparkSession, path: str, label: str = "", finished: bool = True
) -> Iterator[_Commit]:
    """Yield a table's commits, newest first, optionally filtered by ``label``.

    The table folder is listed once. ``_SUCCESS`` files are checked lazily as the iterator is consumed.
    """
    for folder in list_descending(spark, f"{escape_glob(path)}/*{escape_glob(label)}"):
        match = _COMMIT_FOLDER_PATTERN.fullmatch(folder.rpartition("/")[2])
        if (
            match
            and label in ("", match[3])
            and (not finished or exists(spark, join_path(folder, "_SUCCESS")))
        ):
            yield _Commit(int(match[1]), match[2], match[3] or "")


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``rows`` on all columns of ``keys``, using null-safe equality."""
    condition = " AND ".join(f"{column} <=> _key_{column}" for column in keys.columns)
    return rows.join(
        keys.toDF(*(f"_key_{column}" for column in keys.columns)),
        F.expr(condition),
        how,
    )


def _build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate that matches every row of ``keys`` and lets the scan skip files, row groups and pages."""
    first_column = keys.columns[0]
    key_ranges = keys.agg(
        *(F.struct(F.min(name), F.max(name)) for name in keys.columns)
    ).first()
    predicates = {
        name: F.col(name).between(*map(F.lit, bounds))
        for name, bounds in zip(keys.columns, key_ranges)
    }
    values = [
        row[0]
        for row in keys.select(first_column)
        .dropna()
        .distinct()
        .take(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) <= MAX_PUSHED_VALUES:
        predicates[first_column] = F.col(first_column).isin(values)
    return reduce(
        and_,
        (F.col(name).isNull() | predicate for name, predicate in predicates.items()),
    )


@dataclass
class Table:
    """A versioned table. If ``key`` is set, new rows replace all earlier rows with the same key.

    Every write returns the rows it stored. Writes with a ``label`` are idempotent,
    so it is safe to rerun a job or replay a micro-batch.

    Set ``clustered`` for merge targets. Files are then range-partitioned by the first key column
    and sorted by the others, so a lookup of a few series or months skips most of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    clustered: bool = False

    def __post_init__(self) -> None:
        self.path = join_path(self.path)
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return table_exists(self.spark, self.path)

    def has_write(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return any(_iter_commits_newest_first(self.spark, self.path, label))

    def current_labels(self) -> list[str]:
        """Return the labels of the commits in the current snapshot, oldest first."""
        return [commit.label for commit in self._current_writes()]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commits = self._current_writes()
        if not self.key or len(commits) < 2:
            return self._visible(self._load(commits))
        changed = self._load(commits[1:])
        unchanged = _null_safe_join(
            self._load(commits[:1]), changed.select(*self.key), "left_anti"
        )
        if len(commits) > 2:
            latest_versions = changed.groupBy(*self.key).agg(
                F.max("_write").alias("_write")
            )
            changed = _null_safe_join(changed, latest_versions, "left_semi")
        return self._visible(unchanged.unionByName(changed))

    def read_write(self, label: str) -> DataFrame:
        """Read the rows written by the commit with this label."""
        return self._visible(
            self._load(list(_iter_commits_newest_first(self.spark, self.path, label)))
        )

    def read_all_changes(self) -> DataFrame:
        """Read every row ever appended or upserted, including superseded versions."""
        change_commits = [
            commit
            for commit in _iter_commits_newest_first(self.spark, self.path)
            if commit.kind == "change"
        ]
        return self._visible(self._load(change_commits))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys``, pushing down predicates on its non-timestamp columns."""
        if not self.exists():
            return self.read()
        pushdown_keys = keys.select(
            *(name for name, dtype in keys.dtypes if not dtype.startswith("timestamp"))
        )
        return _null_safe_join(
            self.read().filter(_build_pushdown_filter(pushdown_keys)),
            keys.distinct(),
            "left_semi",
        )

    def unseen(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Deduplicate ``rows`` and drop those whose ID is already stored. Rows with the same ID must be identical."""
        return rows.distinct().join(
            self.lookup(rows.select(id_column)), id_column, "left_anti"
        )

    def overwrite(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return self._write(rows.select(*self.schema.names), "full", label)

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.overwrite(rows)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` to a table without a key."""
        self._rewrite_if_fragmented()
        return self._write(rows.select(*self.schema.names), "change", label)

    def upsert(
        self, rows: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> DataFrame:
        """Insert ``rows``, replacing any stored rows with the same key.

        Keys that match ``replacing`` but are not in ``rows`` are deleted in the same commit.
        ``replacing`` may contain a subset of the key columns.
        """
        self._rewrite_if_fragmented()
        rows = rows.select(*self.schema.names)
        if replacing is not None and self.exists():
            join_keys = [name for name in self.key if name in replacing.columns]
            if len(join_keys) < len(self.key):
                replacing = _null_safe_join(
                    self.read(), replacing.select(*join_keys), "left_semi"
                )
            tombstones = replacing.select(*self.key, F.lit(True).alias("_removed"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return self._write(rows, "change", label)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> DataFrame:
        """Union ``rows`` with the stored rows for the same keys, apply ``combine`` and upsert the result."""
        existing_rows = self.lookup(rows.select(*self.key))
        return self.upsert(
            combine(rows.unionByName(existing_rows.select(*rows.columns))), label
        )

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        if label and self.has_write(label):
            return self.read_write(label)
        last_attempt = next(
            _iter_commits_newest_first(self.spark, self.path, finished=False), None
        )
        commit = _Commit(last_attempt.number + 1 if last_attempt else 0, kind, label)
        if not _COMMIT_FOLDER_PATTERN.fullmatch(commit.folder):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.clustered:
            rows = rows.repartitionByRange(self.key[0]).sortWithinPartitions(
                *self.key[1:], self.key[0]
            )
        if self.key:
            rows = rows.select(
                "*",
                F.lit(commit.number).alias("_write", metadata={"key": list(self.key)}),
            )
        writer = rows.write.options(**self.options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            join_path(self.path, commit.folder),
            self.file_format,
            partitionBy=list(self.partition_by) or None,
        )
        return self._visible(self._load([commit]))

    def _rewrite_if_fragmented(self) -> None:
        commits = self._current_writes()
        is_fragmented = len(commits) > MAX_CHANGES
        if self.key and len(commits) > 1 and not is_fragmented:
            base_size, *change_sizes = (
                get_folder_size(self.spark, join_path(self.path, commit.folder))
                for commit in commits
            )
            is_fragmented = sum(change_sizes) > max(base_size, MIN_REWRITE_BYTES)
        if is_fragmented:
            self.overwrite(self.read())

    def _current_writes(self) -> list[_Commit]:
        """Return the latest full commit and all subsequent changes, oldest first."""
        commits = []
        for commit in _iter_commits_newest_first(self.spark, self.path):
            commits.append(commit)
            if commit.kind == "full":
                break
        return commits[::-1]

    def _load(self, commits: list[_Commit]) -> DataFrame:
        schema = (
            StructType([*self.schema, *_METADATA_SCHEMA]) if self.key else self.schema
        )
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        paths = [join_path(escape_glob(self.path), commit.folder) for commit in commits]
        if not paths:
            return reader.load([]).limit(0)
        if self.partition_by:
            # Spark's partition discovery supports only one base path at a time.
            return reduce(DataFrame.unionByName, map(reader.load, paths))
        return reader.load(paths)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return (rows.filter("_removed IS NULL") if self.key else rows).selectExpr(
            *self.schema.names
        )


def save(
    rows: DataFrame,
    path: str,
    label: str = "",
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored rows."""
    return Table(
        rows.sparkSession, path, rows.schema, file_format=file_format, options=options
    ).overwrite(rows, label)


def save_with_rejects(rows: DataFrame, rejects: DataFrame, path: str) -> DataFrame:
    """Concurrently :func:`save` ``rows`` to ``path`` and the rejected rows to ``<path>_rejects``."""
    saved_rows, _ = run_concurrent_writes(
        rows.sparkSession,
        lambda: save(rows, path),
        lambda: save(rejects, f"{path}_rejects"),
    )
    return saved_rows


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a completed commit."""
    return any(_iter_commits_newest_first(spark, join_path(path)))


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the Parquet table written to ``path`` by a batch or streaming job."""
    path = join_path(path)
    latest_commit = next(_iter_commits_newest_first(spark, path), None)
    if latest_commit is None:
        raise ValueError(f"{path} holds no saved result")
    stored_schema = spark.read.parquet(
        join_path(escape_glob(path), latest_commit.folder)
    ).schema
    key = (
        stored_schema["_write"].metadata["key"]
        if "_write" in stored_schema.names
        else ()
    )
    schema = StructType(
        [
            column
            for column in stored_schema
            if column.name not in _METADATA_SCHEMA.names
        ]
    )
    return Table(spark, path, schema, key).read()
