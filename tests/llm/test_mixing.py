"""Test that raked sampling rates match all target marginals at once and that samples follow those rates."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    reference_token_ids,
    make_edge_case_documents,
    add_conflicting_columns,
)
from thermocast.llm.columns import text_or_empty
from thermocast.llm.jobs import MIXTURE_COLUMNS, source_mixture
from thermocast.llm.mixing import (
    calibrate_mixture,
    replicate_sampled_rows,
    compute_smoothed_targets,
    rake,
    text_profile,
)
from thermocast.llm.vocabulary import Vocabulary

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, topic INT, n_tokens BIGINT"
TARGETS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 1, "1": 1},
}


def compute_shares(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[str(row[column])] += row.n_tokens * weight_fn(row)
    return normalized(totals)


def normalized(weights):
    return {value: weight / sum(weights.values()) for value, weight in weights.items()}


def test_expected_and_sampled_token_shares_match_target_marginals(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news"], [8, 1, 1])[0]
        lang = "de" if rng.random() < (0.5 if source == "news" else 0.2) else "en"
        rows.append(
            (doc_id, source, lang, int(rng.random() < 0.3), rng.randint(1, 100))
        )
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = calibrate_mixture(docs, TARGETS, token_share=0.3).collect()
    for column, weights in TARGETS.items():
        assert compute_shares(mixed, column, lambda row: row.rate) == pytest.approx(
            normalized(weights), abs=1e-6
        )
        assert compute_shares(mixed, column, lambda row: row.copies) == pytest.approx(
            normalized(weights), abs=0.02
        )
    assert sum(row.rate * row.n_tokens for row in mixed) == pytest.approx(
        0.3 * sum(row[-1] for row in rows)
    )
    assert {row.copies for row in mixed} == {0, 1}
    assert sorted(
        calibrate_mixture(docs.repartition(3), TARGETS, token_share=0.3).collect()
    ) == sorted(mixed)


def test_raking_preserves_corpus_odds_ratio():
    classes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weights = [np.ones(2), np.ones(2)]
    rates = rake(np.array([60.0, 20, 10, 10]), classes, weights, share=0.1, ceiling=1)
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_conflicting_targets_warn_and_last_takes_precedence(caplog):
    classes = [np.array([0, 1])] * 2
    weights = [np.array([9.0, 1]), np.array([1.0, 3])]
    assert rake(
        np.array([100.0, 100]), classes, weights, share=0.2, ceiling=1
    ) == pytest.approx([0.1, 0.3])
    assert "cannot all be met" in caplog.text


def test_minority_class_is_fully_sampled_or_oversampled(spark):
    docs = spark.createDataFrame(
        [(1, "web", "en", 0, 900), (2, "books", "en", 0, 100)], SCHEMA
    )
    targets = {"source": {"web": 1, "books": 1}}
    assert [
        row.rate for row in calibrate_mixture(docs, targets).sort("doc_id").collect()
    ] == pytest.approx([5 / 9, 1])
    oversampled = replicate_sampled_rows(calibrate_mixture(docs, targets, max_epochs=4))
    assert oversampled.columns == docs.columns
    assert oversampled.filter("source = 'books'").count() == 3


def test_handles_edge_case_rows(spark):
    rows = [(1, "web", None, None, 10)] * 2
    rows += [
        (None, None, "en", 0, 20),
        (3, "rare", "en", 0, None),
        (4, "web", "en", 0, -5),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "rate", "copies"
    )
    mixed = calibrate_mixture(
        docs, {"source": {"web": 3, None: 1}}, token_share=0.5
    ).collect()
    rates = Counter((row.doc_id, row.rate) for row in mixed)
    assert rates == {(1, 0.75): 2, (None, 0.25): 1, (3, 0.25): 1, (4, 0.75): 1}
    assert_conflicting_columns_preserved(mixed)
    only_web = replicate_sampled_rows(
        calibrate_mixture(docs, {"source": {"web": 1}}, token_share=1)
    )
    assert sorted(row.doc_id for row in only_web.collect()) == [1, 1, 4]


def test_smoothed_targets_group_rare_categories(spark):
    token_counts = {"a": 100, "b": 49, "c": 9, "d": 4, None: 1}
    docs = spark.createDataFrame(
        [(0, source, "en", 0, count) for source, count in token_counts.items()], SCHEMA
    )
    assert compute_smoothed_targets(docs, ["source"], exponent=0.5, n_named=2) == {
        "source": {"a": 10, "b": 7, None: 6}
    }


def test_handles_empty_input_and_rejects_negative_targets(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert (
        calibrate_mixture(
            docs, compute_smoothed_targets(docs, MIXTURE_COLUMNS)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        calibrate_mixture(docs, {"source": {"web": -1}})


def test_topics_and_token_counts_depend_only_on_text(spark):
    profile_col = text_profile(text_or_empty("text"), Vocabulary(spark))
    profiles = (
        create_documents_df(spark, make_edge_case_documents())
        .select("text", profile_col)
        .collect()
    )
    assert all(
        profile.n_tokens == len(reference_token_ids(text)) for text, profile in profiles
    )
    topics = [(text, profile.topic) for text, profile in profiles]
    assert len(set(topics)) == len(dict(topics))
    assert dict(topics)[None] == dict(topics)["one"] == 0
    assert {0} < set(dict(topics).values()) <= set(range(8))


def test_job_smooths_all_three_marginals(spark, sample_dir):
    mixed = source_mixture(spark, sample_dir).collect()
    for column in MIXTURE_COLUMNS:
        smoothed = normalized(
            {
                value: share**0.7
                for value, share in compute_shares(mixed, column, lambda row: 1).items()
            }
        )
        assert compute_shares(mixed, column, lambda row: row.rate) == pytest.approx(
            smoothed, abs=1e-6
        )
