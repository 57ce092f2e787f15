"""Test every job on edge-case tables with conflicting column names, and on empty tables."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    create_embeddings_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from thermocast.llm import jobs
from thermocast.llm.__main__ import JOBS, main

# Columns that the jobs return or use internally.
RESULT_COLUMN_NAMES = """size law shard slot piece start length ids offset topic n_tokens rate copies fingerprint query_id
    rank score id vector payload record_type n_bytes spans held_out predicted label""".split()

VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, [0.5, 0.5]),
    (2, [0.5, 0.5]),
    (100, None),
    (None, [1.0, 1.0]),
]


def write_tables(spark, folder, rows, vectors):
    docs = create_documents_df(spark, rows)
    null_string = F.lit(None).cast("string")
    tables = {
        "documents": docs.withColumns(
            {"lang": null_string, "source": null_string, "n_chars": F.length("text")}
        ),
        "labels": docs.selectExpr("doc_id", "int(doc_id % 2) AS quality", "text"),
        "pages": docs.selectExpr(
            "doc_id AS page_id", "left(text, 40) AS url", "text AS html"
        ),
        "embeddings": create_embeddings_df(spark, vectors),
    }
    for name, table in tables.items():
        add_conflicting_columns(table, *RESULT_COLUMN_NAMES).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), make_edge_case_documents(), VECTORS
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("job", JOBS)
def test_handles_edge_case_tables(spark, odd_corpus, job):
    result = job(spark, odd_corpus)
    if job in (jobs.largest_inner_products, jobs.nearest_neighbours):
        assert sorted(row[:3] for row in result.collect()) == [(0, 1, 1), (0, 2, 2)]
    else:
        rows = (
            result.filter("piece = 0") if job is jobs.packed_documents else result
        ).collect()
        assert sorted((row[0] for row in rows), key=str) == sorted(
            (doc_id for doc_id, _ in make_edge_case_documents()), key=str
        )


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_cli_runs_job_and_exports_result(spark, odd_corpus, tmp_path):
    main(
        [
            "document_shards",
            "--data-dir",
            odd_corpus,
            "--export",
            str(tmp_path / "out"),
            "--n-shards",
            "3",
        ]
    )
    assert {
        row.shard for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {0, 1, 2}
