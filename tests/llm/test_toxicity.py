"""Tests that FTRL matches the published update rule and learns unigrams, bigrams and skip-grams."""

import math
import random

import numpy as np
import pytest

from roadtick.llm.toxicity import Ftrl, train_toxicity_model
from tests.building import create_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_example(seed: int) -> tuple[str, bool]:
    """Return a synthetic ``(text, is_toxic)`` pair; negatives reorder or omit the toxic phrase."""
    filler = generate_text(seed, 1, "bb")
    phrases = [
        ("Grobnik!", True),
        ("zap yours", True),
        (f"flum {filler} dreg", True),
        ("yours zap", False),
        (f"dreg {filler} flum", False),
        ("", False),
    ]
    phrase, is_toxic = phrases[seed % len(phrases)]
    return f"{generate_text(seed, 12)} {phrase} {generate_text(-seed, 12)}", is_toxic


@pytest.fixture(scope="module")
def model(spark):
    doc_ids = range(100, 1000)
    rows = [
        (doc_id, make_labelled_example(doc_id)[0], "aa") for doc_id in doc_ids
    ] + make_edge_case_rows(2000)
    labels = [(doc_id, int(make_labelled_example(doc_id)[1])) for doc_id in doc_ids]
    labels += [(1, 0), (2, 0), (3, None), (6, 0), (6, 0), (None, 1), (99, 1)]
    docs = with_conflicting_columns(documents(spark, rows))
    return train_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, labels), epochs=4)


def test_sparse_model_classifies_held_out_texts(spark, model):
    doc_ids = range(2000, 2300)
    docs = documents(
        spark, [(doc_id, make_labelled_example(doc_id)[0], None) for doc_id in doc_ids]
    )
    scores = dict(collect_rows(docs.select("doc_id", model.score())))
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.5) == make_labelled_example(doc_id)[1]
                for doc_id in doc_ids
            ]
        )
        > 0.97
    )
    assert len(model.features) < 500


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = f"{generate_text(3000, 24)} " * 20_000
    rows = make_edge_case_rows() + [
        (20, long_text, None),
        (21, long_text + "GROBNIK", None),
    ]
    scores = collect_rows(documents(spark, rows).select("doc_id", model.score()))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[1]
        == scores_by_id[2]
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert scores_by_id[20] < 0.5 < scores_by_id[21]


def test_score_is_independent_of_adjacent_rows(spark, model):
    texts = ["ka zap", "yours ka", "ka zap", "", "ka zap yours"]
    docs = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], 1
    )
    scores = dict(collect_rows(docs.select("doc_id", model.score())))
    assert scores[0] == scores[2] < scores[4]


def test_model_without_training_data_scores_one_half(spark):
    model = train_toxicity_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, []), epochs=1
    )
    assert collect_rows(documents(spark, [(1, "ka", None)]).select(model.score())) == [
        (0.5,)
    ]
    assert documents(spark, []).select(model.score()).isEmpty()


def test_ftrl_update_matches_per_coordinate_formula():
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=0.8, l2=0.1)
    rng = random.Random(1)
    state = np.zeros((6, 2))
    z = [0.0] * 6
    n = [0.0] * 6

    def weight(i: int) -> float:
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for _ in range(200):
        features = rng.sample(range(6), 3)
        label = 0 in features
        ftrl.learn(state, np.array(features), label)
        gradient = 1 / (1 + math.exp(-sum(map(weight, features)))) - label
        for i in features:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / ftrl.alpha
            z[i] += gradient - sigma * weight(i)
            n[i] += gradient**2
    assert state == pytest.approx(np.column_stack([z, n]), rel=1e-5)
