"""Tests for the toxicity, language and quality classifiers and for training data sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from barflow.llm import language_id, quality, queries, toxicity
from barflow.llm.learning import init_gru_weights
from barflow.llm.sampling import Sample, balanced_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    assert_gradients,
    make_documents_df,
    assign_fold,
    make_edge_case_documents_df,
    reference_gru_states,
    to_multiset,
    read_sample_table,
)


def make_synthetic_language_text(
    num_words, seed, syllables="ba be bi da de di ka ke ki la le li ma me mi na ne ni"
):
    """Generate text in a synthetic language built from the given syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def get_held_out_rows(result_df, sample_dir, label_table, fold, num_folds):
    rows = result_df.toPandas()
    assert sorted(rows.doc_id) == sorted(
        read_sample_table(sample_dir, "documents").doc_id
    )
    assert list(rows.held_out) == [
        assign_fold(doc_id, num_folds) == fold for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    return rows[rows.held_out].merge(read_sample_table(sample_dir, label_table))


def test_toxicity_of_held_out_documents(spark, sample_dir):
    rows = get_held_out_rows(
        queries.toxicity_scores(spark, sample_dir), sample_dir, "labels", 0, 5
    )
    assert (rows.predicted == (rows.score >= 0.5)).all()
    false_positive_rate, recall = rows.groupby("toxic").predicted.mean()
    assert false_positive_rate < 0.1 and recall > 0.6


def test_quality_of_held_out_documents(spark, sample_dir):
    rows = get_held_out_rows(
        queries.quality_scores(spark, sample_dir), sample_dir, "labels", 0, 5
    )
    assert (rows.predicted == (rows.score >= 0.3)).all()
    false_positive_rate, recall = rows.groupby("quality").predicted.mean()
    assert false_positive_rate < 0.1 and recall > 0.98


def test_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir)
    rows = get_held_out_rows(predictions, sample_dir, "documents", 2, 4)
    assert (rows.lang_pred == rows.lang).mean() > 0.97


@pytest.fixture(scope="module")
def insults():
    # "snollygoster" is a placeholder for a toxic word.
    texts = [
        make_synthetic_language_text(80, i)
        + " snollygoster" * (i % 5 == 0) * (1 + i % 2)
        for i in range(200)
    ]
    labels = [int(i % 5 == 0) for i in range(200)]
    return toxicity.train_toxicity_model(
        Sample([text.encode() for text in texts], labels)
    )


def test_detects_unseen_misspellings(insults):
    spellings = [
        "SNOLLYGOSTER",
        "snollyg0ster",
        "snolllygosterr",
        "5nollygoster!",
        "baker",
    ]
    texts = [
        f"{make_synthetic_language_text(80, -i)} {word} {word}".encode()
        for i, word in enumerate(spellings, 900)
    ]
    assert list(insults.probabilities(texts) >= 0.5) == [True, True, True, True, False]


def test_bag_of_subwords_is_independent_of_batching_and_word_order(
    insults, monkeypatch
):
    texts = [
        b"snolly",
        b"goster",
        b"snolly goster",
        b"",
        f"{make_synthetic_language_text(500, 1)} snollygoster".encode(),
    ]
    unbatched_scores = [
        insults.probabilities([b" ".join(text.split()[::-1])])[0] for text in texts
    ]
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 10)
    np.testing.assert_allclose(
        insults.probabilities(texts), unbatched_scores, rtol=1e-4
    )


@pytest.fixture(scope="module")
def identifier():
    syllables_by_lang = {"aa": "ba da ka la ma", "oo": "bö dö kö lö mö"}
    labels = ["aa", "oo"] * 20
    texts = [
        make_synthetic_language_text(30, i, syllables_by_lang[label]).encode()
        for i, label in enumerate(labels)
    ]
    return language_id.train_language_identifier(Sample(texts, labels), steps=30)


def test_pooling_weights_all_positions_of_long_text_equally(identifier):
    mixed_text = b"bada ka " * 10_000 + "böd kö".encode() * 30_000
    pooled = identifier.probabilities([b"dala", mixed_text, b""])
    np.testing.assert_allclose(pooled, [[1, 0], [0.25, 0.75], [0, 0]], atol=0.02)
    np.testing.assert_allclose(
        identifier.probabilities([mixed_text])[0], pooled[1], rtol=1e-5
    )


def test_bidirectional_gru_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float)
        for name, w in init_gru_weights(rng, 514, 3, stack=(2,)).items()
    }
    weights["output"] = rng.normal(size=(2, 7))
    windows = np.array([[256, 97, 98, 97, 99], [100, 101, 97, 256, 256]])
    targets = np.array([1, 0])

    def compute_loss():
        total = 0
        input_weights = weights["input"]
        recurrent_weights = weights["recurrent"]
        for symbols, target in zip(windows, targets):
            forward = reference_gru_states(
                input_weights, recurrent_weights[:, 0], symbols
            )
            backward = reference_gru_states(
                input_weights, recurrent_weights[:, 1], symbols[::-1] + 257
            )
            exp_logits = np.exp(
                np.column_stack([forward, backward[::-1], np.ones(5)])
                @ weights["output"].T
            )
            total -= np.log(exp_logits[:, target] / exp_logits.sum(axis=1))[
                symbols < 256
            ].sum()
        return total

    assert_gradients(
        language_id.window_gradients(weights, windows.T, targets), weights, compute_loss
    )


def make_web_statistics(num_clean, num_corrupted):
    """Return ``(statistics, texts)`` for clean texts followed by deliberately corrupted ones."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:9] * 40,
    ]
    texts = [make_synthetic_language_text(100, 1000 + i) for i in range(num_clean)]
    texts += [
        corruptions[i % 3](make_synthetic_language_text(100, 5000 + i))
        for i in range(num_corrupted)
    ]
    return quality.compute_text_statistics([text.encode() for text in texts]), texts


@pytest.mark.parametrize("junk", [0, 40, 240])
def test_estimates_class_prior_without_negative_labels(junk):
    positives = quality.compute_text_statistics(
        [make_synthetic_language_text(100, i).encode() for i in range(200)]
    )
    unlabelled, texts = make_web_statistics(400 - junk, junk)
    model = quality.train_quality_model(positives, unlabelled)
    assert model.prior == pytest.approx(1 - junk / 400, abs=0.04)
    predictions = model.probabilities([text.encode() for text in texts]) >= 0.3
    assert list(predictions) == [True] * (400 - junk) + [False] * junk


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(0)
    positives, unlabelled = np.dstack(
        [rng.normal(size=(2, 30, 200)), np.ones((2, 30, 1))]
    )
    weights = quality.minimise_risk(positives, unlabelled, prior=0.7)
    negative_risks = [
        np.mean(1 / (1 + np.exp(-features @ weights)))
        for features in (unlabelled, positives)
    ]
    assert negative_risks[0] - 0.7 * negative_risks[1] > -0.05


def test_scores_edge_case_rows_independently(spark, insults, identifier):
    docs = make_edge_case_documents_df(spark)
    quality_model = quality.train_quality_model(
        make_web_statistics(90, 0)[0], make_web_statistics(90, 30)[0]
    )
    operators = [insults.score, quality_model.score, identifier.label]
    for operator, prediction_col in zip(
        operators, ["predicted", "predicted", "lang_pred"]
    ):
        scored_df = operator(docs)
        assert_preserves_input_columns(
            scored_df, docs, replaced=["score", prediction_col]
        )
        rows = scored_df.collect()
        assert [tuple(row[:4]) for row in rows] == EDGE_CASE_ROWS
        assert all(0 <= row.score <= 1 for row in rows)
        assert (rows[0].score, rows[3].score) == pytest.approx(
            (rows[1].score, rows[4].score)
        )
        assert not operator(make_documents_df(spark, [])).collect()
    assert [row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)] == [
        1,
        2,
        3,
        5,
    ]
    assert_preserves_input_columns(quality_model.keep(docs), docs)


def test_models_return_defaults_without_training_data(spark):
    docs = make_documents_df(spark, [(1, "some text")])
    empty_df = make_documents_df(spark, [])
    labels = empty_df.select("doc_id", lit(1).alias("toxic"))
    assert toxicity.fit_toxicity_model(docs, labels).score(docs).first().predicted == 0
    assert quality.fit_quality_model(docs, empty_df).score(docs).first().score == 0.5
    predictions = language_id.fit_language_identifier(docs).label(docs)
    assert to_multiset(predictions, "lang_pred", "score") == {("und", 0): 1}


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(label):
    model = toxicity.train_toxicity_model(
        Sample([b"some text", b"some more", b""], [label] * 3)
    )
    assert (
        list(model.probabilities([b"some text", b"other", b""]).round()) == [label] * 3
    )


def test_sample_is_bounded_balanced_and_deterministic(spark):
    texts = spark.range(3000).selectExpr(
        "id", "repeat(string(id), if(id = 0, 9999, 2)) AS text"
    )
    labels = spark.range(-50, 3000).selectExpr(
        "id", "if(id = 1, null, int(id % 100 = 0))"
    )
    sample = balanced_sample(texts, labels, max_rows=200, max_bytes=5000)
    assert Counter(sample.labels) == {0: 170, 1: 29}
    duplicated_inputs = texts.union(texts).repartition(7), labels.union(labels)
    assert balanced_sample(*duplicated_inputs, max_rows=200, max_bytes=5000) == sample
