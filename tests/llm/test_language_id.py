"""Tests for GRU gradients and for language identification of held-out documents and spans."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roadtick.llm.gru import PADDING, ByteGru
from roadtick.llm.language_id import train_language_identifier
from roadtick.llm.rows import MAX_LABELS, sample_per_label
from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, make_document_rows(120) + make_edge_case_rows())
    )
    return train_language_identifier(docs, steps=120)


@pytest.fixture
def network() -> ByteGru:
    weights = ByteGru.untrained(3, 4, np.random.default_rng(0))
    return ByteGru(*(param.astype(np.float64) for param in weights))


def identified(docs, model) -> list[tuple]:
    return collect_rows(
        docs.select("doc_id", model.identify().alias("it")).select("doc_id", "it.*")
    )


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[5, 7, 5, 9, 1], [9, 9, 2, PADDING, PADDING]])
    labels = np.array([2, 0])

    def compute_loss(weights: ByteGru) -> float:
        target_probs = weights.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(target_probs[windows.T != PADDING]).mean()

    rng = np.random.default_rng(1)
    for name, gradient in network.gradient(windows, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        if name == "embedding":
            delta[PADDING] = 0
        weights_plus, weights_minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        assert (
            compute_loss(weights_plus) - compute_loss(weights_minus)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-5)


def test_network_ignores_padding_and_uses_bidirectional_context(network):
    def predict_second_byte(*window: int) -> np.ndarray:
        return network.probabilities(np.array([window]))[1]

    assert predict_second_byte(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_second_byte(1, 2, 3)
    )
    assert predict_second_byte(9, 2, 3) != pytest.approx(predict_second_byte(1, 2, 3))
    assert predict_second_byte(1, 2, 9) != pytest.approx(predict_second_byte(1, 2, 3))


def test_identifies_held_out_texts_regardless_of_case(spark, model):
    languages = ["aa", "bb", "cc"] * 40
    texts = [generate_text(-n, 3 + n % 30, lang) for n, lang in enumerate(languages)]
    rows = [(n, text.upper() if n % 2 else text, None) for n, text in enumerate(texts)]
    predictions = identified(documents(spark, rows), model)
    assert all(
        lang == languages[n] and 0.5 < score <= 1 for n, lang, score in predictions
    )


def test_scores_full_text_and_labels_language_spans(spark, model):
    prefix = generate_text(1, 4000, "bb") + " "
    body = generate_text(2, 16_000, "aa")
    docs = documents(
        spark, [(1, None, None), (2, prefix + body, None), (3, "да", None)], 1
    )
    [(_, lang, score)] = identified(docs.filter("doc_id = 2"), model)
    assert lang == "aa" and score == pytest.approx(
        len(body) / len(prefix + body), abs=0.05
    )

    spans = dict(collect_rows(docs.select("doc_id", model.spans())))
    assert spans[1] == [] and spans[3] == [{"lang": "cc", "start": 0, "stop": 4}]
    labels = np.concatenate(
        [[span["lang"]] * (span["stop"] - span["start"]) for span in spans[2]]
    )
    assert np.mean(labels == ["bb"] * len(prefix) + ["aa"] * len(body)) > 0.98


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identified(documents(spark, make_edge_case_rows()), model)
    assert len(predictions) == len(make_edge_case_rows())
    assert {
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    } == {(doc_id, 0.0) for doc_id in (1, 2, 3, 4, None)}


def test_predicts_undetermined_without_training_examples(spark, model):
    docs = documents(spark, [(1, "ka lo", None)])
    assert identified(docs, train_language_identifier(docs)) == [(1, "und", 0.0)]
    assert identified(documents(spark, []), model) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = make_document_rows(300, words=5) + [(1, "rare", "dd")] * 3

    def collect_sample(partitions: int) -> list[tuple]:
        labelled_df = documents(spark, rows, partitions).withColumnRenamed(
            "lang", "label"
        )
        return sorted(collect_rows(sample_per_label(labelled_df, 20, seed=0)))

    assert collect_sample(1) == collect_sample(4)
    assert [label for label, _ in collect_sample(1)] == ["aa"] * 20 + ["bb"] * 20 + [
        "cc"
    ] * 20 + ["dd"]


def test_rejects_high_cardinality_label_column(spark):
    labelled_df = spark.range(MAX_LABELS + 1).select(
        col("id").alias("label"), lit("ka").alias("text")
    )
    with pytest.raises(ValueError):
        sample_per_label(labelled_df, 1, seed=0)
