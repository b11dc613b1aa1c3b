"""Tests for the language model against reference counts, per-token scoring and numerical gradients."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from barflow.llm import language_model, queries
from barflow.llm.language_model import fit_language_model
from barflow.llm.lexicon import END_SYMBOL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_gradients,
    make_documents_df,
    assign_fold,
    make_edge_case_documents_df,
    reference_gru_states,
    read_sample_table,
)

SENTENCES = ["the cat sat on the mat", "a dog ran in a park", "the cat ran in the park"]
CORPUS = [(i, f"{SENTENCES[i % 3]} rare{i % 150}") for i in range(300)]
SMALL_LEXICON = {
    "listed_words": 20,
    "head_words": 8,
    "head_classes": 3,
    "tail_classes": 3,
}


def tokens_of(text):
    return [*(text or "").encode().lower().split(), "end"]


def assert_scores_match_reference(scores, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for tokens in map(tokens_of, texts)
    ]
    actual = scores[
        ["n_tokens", "n_known", "train_tokens", "base_score"]
    ].values.tolist()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-9, atol=1e-6)


def reference_log_probability(network, symbols):
    """Compute a document's natural log probability token by token from the model equations."""
    weights = network.weights
    lexicon = network.lexicon
    total = 0.0
    states = reference_gru_states(
        weights["input"], weights["recurrent"], [END_SYMBOL, *symbols[:-1]]
    )
    for state, symbol in zip(states, symbols):
        class_id = lexicon.class_of[symbol]
        start, end = lexicon.class_offsets[class_id : class_id + 2]
        factors = [
            (weights["classes"], class_id),
            (weights["words"][start:end], symbol - start),
        ]
        for layer, target in factors:
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
    return total


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, CORPUS).coalesce(2), rate=0.3, **SMALL_LEXICON
    )


def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = queries.language_model_scores(spark, sample_dir).toPandas()
    rows = rows.merge(read_sample_table(sample_dir, "documents"), how="outer")
    assert list(rows.held_out) == [
        assign_fold(doc_id, 5) == 1 for doc_id in rows.doc_id
    ]
    assert_scores_match_reference(rows, rows.text, rows.text[~rows.held_out])
    held_out = rows[rows.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


def test_scores_reflect_word_order_and_rare_word_counts(spark, model):
    texts = ["the cat sat on the mat rare99", "mat rare99 the on cat the sat"]
    texts.append("the cat sat on the mat rarest")
    scores = (
        model.score(make_documents_df(spark, enumerate(texts)))
        .toPandas()
        .sort_values("doc_id")
    )
    assert_scores_match_reference(scores, texts, [text for _, text in CORPUS])
    fluent_score, shuffled_score, oov_score = scores.score
    assert fluent_score > scores.base_score.iloc[0] > shuffled_score
    assert fluent_score - oov_score == pytest.approx(math.log10(2.5 / 0.5), abs=1e-5)


def test_smoothed_word_counts_sum_to_symbol_masses(model):
    lexicon = model.network.lexicon
    masses = np.where(np.arange(len(lexicon.masses)) < lexicon.heads, 0, 0.5)
    for word, count in model.counts.collect():
        masses[lexicon.symbols_of([word])[0]] += count + 0.5
    np.testing.assert_allclose(masses, lexicon.masses)


def test_hidden_state_persists_within_documents_and_resets_between_them(
    model, monkeypatch
):
    monkeypatch.setattr(language_model, "_SCORED_AT_ONCE", 7)
    texts = [b"a dog ran", b"", " ".join(SENTENCES * 5).encode(), b"the unseen cat"]
    tokens = model.network.lexicon.read(texts)
    sequences = np.split(tokens.symbols, tokens.offsets[1:-1])
    expected = [
        reference_log_probability(model.network, sequence) for sequence in sequences
    ]
    actual = model.network.log_likelihoods(tokens.symbols, tokens.offsets)
    np.testing.assert_allclose(actual * math.log(10), expected, rtol=1e-4)


def test_backpropagation_through_time(model):
    weights = {
        name: values.astype(float) for name, values in model.network.weights.items()
    }
    network = replace(model.network, weights=weights)
    sequences = [
        network.lexicon.symbols_of([text])
        for text in (b"the dog sat on rare1", b"a cat ran")
    ]
    targets = np.concatenate(sequences)[:, None]
    gradients, _ = network.window_gradients(
        np.roll(targets, 1), targets, network.blank_state(1)
    )
    assert_gradients(
        gradients,
        weights,
        lambda: -sum(
            reference_log_probability(network, sequence) for sequence in sequences
        ),
    )


@pytest.mark.parametrize(
    "training", [EDGE_CASE_ROWS, []], ids=["themselves", "nothing"]
)
def test_scores_edge_case_rows(spark, training):
    model = fit_language_model(
        make_edge_case_documents_df(spark) if training else make_documents_df(spark, [])
    )
    scores = model.score(make_edge_case_documents_df(spark)).toPandas()
    assert_scores_match_reference(
        scores, [row[1] for row in EDGE_CASE_ROWS], [row[1] for row in training]
    )
    assert (np.isfinite(scores.score) & (scores.score < 0)).all()


def test_handles_empty_input(spark, model):
    assert not model.score(make_documents_df(spark, [])).collect()
