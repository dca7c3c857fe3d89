"""Validate the built-in jobs on realistic data against SQL, plain Python or held-out labels."""

import html
import re
import zlib

import duckdb
import pandas as pd
import pytest

from roadtick.llm import jobs, jobs_sql
from tests.comparing import assert_same_rows


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def in_fold(ids: pd.Series, fold: int, num_folds: int) -> pd.Series:
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds == fold)


def run_sql(sql: str, **tables: pd.DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df)
    return connection.sql(sql).fetchall()


def test_shards_contain_all_documents(spark, sample_dir):
    assignments = jobs.shard_documents(spark, sample_dir)
    docs = table(sample_dir, "documents")
    encoded_texts = zip(docs.doc_id, docs.text.str.encode("utf-8"))
    assert_same_rows(
        assignments.drop("shard", "slot"),
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded_texts
        ],
    )
    assert assignments.select("shard", "slot").distinct().count() == len(docs)


def test_toxicity_scores_meet_held_out_auc_and_accuracy_thresholds(spark, sample_dir):
    scores_df = jobs.score_toxicity(spark, sample_dir).toPandas()
    assert len(scores_df) == len(table(sample_dir, "documents"))
    assert (scores_df.held_out == in_fold(scores_df.doc_id, 0, 5)).all()
    assert (scores_df.predicted == (scores_df.score >= 0.5)).all()

    held_out_df = scores_df[scores_df.held_out].merge(table(sample_dir, "labels"))
    toxic_scores, clean_scores = (
        held_out_df.score[held_out_df.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (held_out_df.predicted == held_out_df.toxic).mean() > 0.93


def test_flags_documents_containing_benchmark_items(spark, sample_dir):
    docs = table(sample_dir, "documents")
    items = table(sample_dir, "benchmark").text
    expected_flags = [any(item in text for item in items) for text in docs.text]
    flags_df = jobs.flag_benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected_flags)
    assert_same_rows(flags_df, list(zip(docs.doc_id, expected_flags)))


def test_language_id_meets_held_out_accuracy_threshold(spark, sample_dir):
    predictions = jobs.identify_languages(spark, sample_dir).toPandas()
    assert (predictions.held_out == in_fold(predictions.doc_id, 2, 4)).all()
    held_out_df = predictions[predictions.held_out].merge(
        table(sample_dir, "documents")
    )
    assert (held_out_df.lang_pred == held_out_df.lang).mean() > 0.98


def test_extracted_text_matches_article_element(spark, sample_dir):
    expected = []
    for page_id, url, page in table(sample_dir, "pages").itertuples(index=False):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.extract_articles(spark, sample_dir), expected)


def test_nearest_embeddings_match_sql(spark, sample_dir):
    expected = run_sql(
        jobs_sql.NEAREST_EMBEDDINGS, embeddings=table(sample_dir, "embeddings")
    )
    assert_same_rows(jobs.nearest_embeddings(spark, sample_dir), expected)


def test_likelihoods_match_sql_and_outperform_unigram_baseline(spark, sample_dir):
    docs = table(sample_dir, "documents")
    folds = docs[["doc_id"]].assign(held_out=in_fold(docs.doc_id, 1, 5))
    scores_df = jobs.score_likelihood(spark, sample_dir)
    expected = run_sql(jobs_sql.INDEPENDENT_WORD_SCORES, documents=docs, folds=folds)
    assert_same_rows(scores_df.drop("score"), expected)
    held_out_df = scores_df.where("held_out").toPandas()
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.9


def test_mixture_is_proportional_to_sqrt_of_token_counts(spark, sample_dir):
    plan = (
        jobs.mix_documents(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    for group_key in (plan.lang, plan.source):
        sqrt_counts = plan.n_tokens.groupby(group_key).sum() ** 0.5
        token_shares = (plan.n_tokens * plan.rate).groupby(
            group_key
        ).sum() / plan.n_tokens.sum()
        assert token_shares.to_dict() == pytest.approx(
            (sqrt_counts / sqrt_counts.sum()).to_dict(), rel=0.01
        )


def test_exact_duplicates_share_a_component(spark, sample_dir):
    groups = jobs.group_near_duplicates(spark, sample_dir).toPandas()
    groups = groups.merge(table(sample_dir, "documents"))
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (groups.groupby("text").component_id.nunique() == 1).all()
    assert (
        groups.groupby("component_id").doc_id.transform("min") == groups.component_id
    ).all()
