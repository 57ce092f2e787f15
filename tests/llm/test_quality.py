"""Test that the quality classifier is accurate on held-out documents, is calibrated, and uses only the text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from thermocast.llm.batches import hash_buckets, split_words
from thermocast.llm.jobs import quality_scores
from thermocast.llm.quality import (
    QualityModel,
    calibrate_temperature,
    fit_quality_model,
    is_held_out,
)
from thermocast.llm.word_vectors import (
    BUCKETS,
    DIMENSIONS,
    learn_word_vectors,
    pool_documents,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def get_word_buckets(text):
    return hash_buckets(split_words(pa.array([text]))[0], BUCKETS)


def create_labelled_corpus(spark):
    """Create document and label DataFrames from edge-case rows and synthetic prose.

    Every fourth synthetic text is deliberately made low quality with uppercase and exclamation marks.
    """
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 300)}
    texts |= {
        doc_id: text.upper().replace(" ", "!! ")
        for doc_id, text in texts.items()
        if doc_id % 4 == 0
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts] + [
        (101, 1),
        (102, None),
        (103, 7),
        (None, 0),
        (999, 0),
        (0, 1),
    ]
    return create_documents_df(
        spark, [*make_edge_case_documents(), *texts.items()]
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_words_in_same_context_get_similar_vectors(spark):
    texts = [
        "the small cat sleeps here",
        "the small dog sleeps here",
        "prices of oil rose sharply",
    ]
    cat, dog, oil = learn_word_vectors(
        create_documents_df(spark, list(enumerate(texts)))
    )[get_word_buckets("cat dog oil")]
    assert cat @ dog > 0.5 + cat @ oil


def test_pooling_covers_every_word_of_a_long_text():
    vectors = (
        np.random.default_rng(0).normal(size=(BUCKETS, DIMENSIONS)).astype(np.float32)
    )
    text = generate_text(0, 20_000)
    empty, pooled = pool_documents(pa.array(["", text]), vectors)
    embeddings = vectors[get_word_buckets(text)].astype(float)
    assert pooled[: 2 * DIMENSIONS] == pytest.approx(
        np.r_[embeddings.mean(axis=0), embeddings.std(axis=0)], abs=1e-4
    )
    autocorrelations = [
        (embeddings[:-lag] * embeddings[lag:]).sum() / np.square(embeddings).sum()
        for lag in (1, 2)
    ]
    assert pooled[-3:] == pytest.approx(
        [*autocorrelations, np.log1p(len(embeddings))], abs=1e-5
    )
    assert not empty.any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert calibrate_temperature(3 * logits, labels.astype(float)) == pytest.approx(
        3, rel=0.08
    )


def test_handles_edge_case_rows(spark):
    docs, labels = create_labelled_corpus(spark)
    docs = add_conflicting_columns(docs, "score", "label", "quality", "id")
    model = fit_quality_model(docs, labels, max_labelled_rows=100)
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert all(row.score == 0 for row in scored if not (row.text or "").strip())
    assert len({(row.text, row.score) for row in scored}) == len(
        {row.text for row in scored}
    )
    assert_conflicting_columns_preserved(scored)
    filtered = model.keep_good(docs.filter("doc_id >= 100")).collect()
    assert [(row.doc_id, row.score) for row in filtered] == [
        (doc_id, "score") for doc_id in range(100, 300) if doc_id % 4
    ]


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    docs, labels = create_labelled_corpus(spark)
    quality = F.col("quality")
    flipped = labels.withColumn(
        "quality", F.when(is_held_out(F.col("doc_id")), 1 - quality).otherwise(quality)
    )
    baseline = fit_quality_model(docs, labels)
    retrained = fit_quality_model(docs.repartition(3), flipped.repartition(2))
    assert baseline.score(docs).collect() == retrained.score(docs).collect()


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs, labels = create_labelled_corpus(spark)
    model = fit_quality_model(docs, labels)
    path = str(tmp_path / "model [1]")
    model.save(spark, path)
    assert (
        QualityModel.load(spark, path).score(docs).collect()
        == model.score(docs).collect()
    )


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, "more words")])
    for labels, expected_score in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        assert [row.score for row in model.score(docs).collect()] == pytest.approx(
            [expected_score] * 2
        )


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        fit_quality_model(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
