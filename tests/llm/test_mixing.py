"""Tests for domain classification and for fitting sampling rates to mixture targets."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roadtick.llm.domains import train_domain_classifier
from roadtick.llm.jobs import fit_document_mixture
from roadtick.llm.mixing import MissedTargetWarning, fit_mixture
from roadtick.toolkit import joins
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    with_sources,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# A few words from each of two languages make the domain ambiguous.
MIXED_LANGUAGE_ROWS = [
    (n, f"{generate_text(n, 1 + n % 2)} {generate_text(n, 1 + n % 3, 'bb')}", None)
    for n in range(1000, 1300)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labelled = with_conflicting_columns(
        documents(spark, make_document_rows(200) + make_edge_case_rows())
    )
    return train_domain_classifier(labelled.withColumnRenamed("lang", "domain"))


def token_matrix(mixture) -> tuple[np.ndarray, np.ndarray]:
    """Return the document-by-domain matrix of expected token counts and the sampling rates."""
    rows = collect_rows(mixture.plan().select("n_tokens", "posterior", "rate"))
    tokens = np.array(
        [np.multiply(n_tokens, posterior) for n_tokens, posterior, _ in rows]
    )
    return tokens, np.array([rate for *_, rate in rows])


def tokens_by_source(mixture) -> dict[str | None, float]:
    expected_tokens = F.sum(col("rate") * col("n_tokens"))
    return dict(collect_rows(mixture.plan().groupBy("source").agg(expected_tokens)))


def make_skewed_sources(spark, hot_rows: int):
    """Build ``hot_rows`` copies of a 100-word text in one source and a single copy in another."""
    source = when(col("id") == 0, "tiny").otherwise("hot").alias("source")
    text = lit(generate_text(0, 100)).alias("text")
    return spark.range(hot_rows + 1).select(col("id").alias("doc_id"), text, source)


def test_predicts_domain_of_held_out_documents(spark, classifier):
    rows = [
        (n, generate_text(-n, 20, lang), lang)
        for n, lang in enumerate(classifier.domains * 20)
    ]
    plan = fit_mixture(documents(spark, rows), classifier).plan()
    assert_same_rows(
        plan.select("doc_id", "n_tokens", "domain"), [(n, 20, d) for n, _, d in rows]
    )


def test_soft_assignments_meet_targets_in_expectation_and_in_sample(spark, classifier):
    docs = documents(spark, make_document_rows(1200, words=10) + MIXED_LANGUAGE_ROWS)
    mixture = fit_mixture(docs, classifier, {"aa": 1, "bb": 3, "cc": 4}, tokens=16_000)
    tokens, rates = token_matrix(mixture)
    assert rates @ tokens == pytest.approx([2000, 6000, 8000], rel=1e-3)
    assert rates @ tokens == pytest.approx(
        [total.expected for total in mixture.domains.values()]
    )
    assert (
        rates.min() >= 0 and (tokens.max(axis=1) < 0.8 * tokens.sum(axis=1)).sum() > 20
    )

    sample_counts = Counter(
        lang for (lang,) in collect_rows(mixture.sample(docs).select("lang"))
    )
    assert sample_counts["cc"] * 10 == pytest.approx(8000, rel=0.05)
    assert sample_counts.total() == sum(
        copies for (copies,) in collect_rows(mixture.plan().select("copies"))
    )


def test_meets_source_and_domain_targets_jointly(spark, classifier):
    docs = with_sources(
        documents(spark, make_document_rows(280, words=10) + MIXED_LANGUAGE_ROWS)
    )
    weights = {"aa": 1, "bb": 1, "cc": 1}
    source_weights = {"web": 1, "books": 4, None: 1}
    mixture = fit_mixture(
        docs, classifier, weights, "source", source_weights, tokens=6000
    )
    tokens, rates = token_matrix(mixture)
    assert rates @ tokens == pytest.approx([2000] * 3, rel=1e-3)
    by_source = (
        mixture.plan().groupBy("source").agg(F.sum(col("rate") * col("n_tokens")))
    )
    expected = {"web": 1000, "books": 4000, None: 1000}
    assert dict(collect_rows(by_source)) == pytest.approx(expected, rel=1e-3)


def test_many_equal_sized_sources_keep_unit_sampling_rate(spark, classifier):
    docs = create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, generate_text(0, 400), f"site {n}") for n in range(1000)],
    )
    mixture = fit_mixture(docs, classifier, source="source")
    assert token_matrix(mixture)[1] == pytest.approx([1] * 1000, rel=1e-3)
    assert_same_rows(
        mixture.sources.select("available", "target"), [(400.0, 400.0)] * 1000
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_ROW_LIMIT])
def test_applies_weights_to_many_sources(
    spark, classifier, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    weights = {f"site {n}": 300 + n for n in range(300)} | {None: 700}
    docs = create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, generate_text(0, 400), name) for n, name in enumerate(weights)],
    )
    mixture = fit_mixture(
        docs, classifier, {"aa": 1}, "source", weights, sum(weights.values())
    )
    assert tokens_by_source(mixture) == pytest.approx(weights, rel=1e-3)


@pytest.mark.parametrize("hot_rows", [999, 50_000])
def test_skewed_sources_meet_targets(spark, classifier, recwarn, hot_rows):
    mixture = fit_mixture(
        make_skewed_sources(spark, hot_rows), classifier, {"aa": 1}, "source"
    )
    tiny_target = 100 * (hot_rows + 1) / (math.sqrt(hot_rows) + 1)
    expected = {"tiny": tiny_target, "hot": tiny_target * math.sqrt(hot_rows)}
    assert tokens_by_source(mixture) == pytest.approx(expected, rel=1e-3)
    assert not any(warning.category is MissedTargetWarning for warning in recwarn)


def test_enforces_max_rate_and_warns_on_missed_target(spark):
    docs = make_skewed_sources(spark, 999).withColumn("lang", lit("aa"))
    with pytest.warns(
        MissedTargetWarning, match="'tiny'.* 800 tokens for a target of 3067"
    ):
        mixture = fit_document_mixture(docs, max_rate=8)
    assert tokens_by_source(mixture)["tiny"] == 800


def test_residual_for_infeasible_targets_matches_dense_solver(spark, classifier):
    docs = documents(spark, make_document_rows(40, words=4) + MIXED_LANGUAGE_ROWS)
    mixture = fit_mixture(docs, classifier, {"aa": 1, "cc": 1}, max_rate=3)
    tokens, rates = token_matrix(mixture)
    available, targets, _ = np.transpose(list(mixture.domains.values()))
    scale = np.maximum(available, targets) ** 0.5
    tokens, targets = tokens / scale, targets / scale

    reference_rates = np.ones(len(rates))
    step_size = 1 / np.linalg.norm(tokens, 2) ** 2
    for _ in range(20_000):
        reference_rates = np.clip(
            reference_rates + step_size * tokens @ (targets - reference_rates @ tokens),
            0,
            3,
        )
    assert rates.min() == 0 and rates.max() == 3
    assert math.dist(rates @ tokens, targets) < 1.001 * math.dist(
        reference_rates @ tokens, targets
    )


def test_upsamples_edge_case_rows_intact_and_keeps_blank_documents_once(
    spark, classifier
):
    rows = make_document_rows(12) + make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    available = {
        name: total.available
        for name, total in fit_mixture(docs, classifier).domains.items()
    }
    assert sum(available.values()) == pytest.approx(
        sum(len((text or "").encode().split()) for _, text, _ in rows)
    )

    upsampled = fit_mixture(
        docs, classifier, available, tokens=2 * sum(available.values())
    ).sample(docs)
    assert upsampled.columns == docs.columns
    non_blank_rows = [row for row in rows if (row[1] or "").strip()]
    assert_same_rows(
        [row[:3] for row in collect_rows(upsampled)], rows + non_blank_rows
    )


def test_query_plans_contain_no_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    docs = spark.sql(
        "VALUES (1, 'ka', 'aa'), (2, 'pf', 'bb') AS docs(doc_id, text, domain)"
    )
    sample = fit_mixture(docs, train_domain_classifier(docs), source="domain").sample(
        docs
    )
    plans.append(sample._jdf.queryExecution().executedPlan().toString())
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


@pytest.mark.parametrize("weights", [{"zz": 1}, {"aa": -1, "bb": 2}])
def test_rejects_invalid_weights(spark, classifier, weights):
    with pytest.raises(ValueError):
        fit_mixture(documents(spark, []), classifier, weights)


def test_handles_empty_input_and_untrained_classifier(spark, classifier):
    empty_df = documents(spark, [])
    assert fit_mixture(empty_df, classifier).sample(empty_df).isEmpty()

    untrained = train_domain_classifier(empty_df.withColumnRenamed("lang", "domain"))
    docs = documents(spark, make_edge_case_rows(10))
    mixture = fit_mixture(docs, untrained)
    assert_same_rows(mixture.sample(docs), docs)
    assert set(collect_rows(mixture.plan().select("domain", "rate", "copies"))) == {
        (None, 1.0, 1)
    }
