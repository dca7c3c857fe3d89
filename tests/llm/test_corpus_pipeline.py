"""Test that each pipeline stage drops only the rows it targets and passes the rest downstream."""

from collections import Counter

import pytest

import corpus_pipeline
from roadtick.workspace import materialise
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
from tests.test_lost_executors import simulate_executor_loss_after_writes

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_ROWS = make_document_rows(160)
INJECTED_ROWS = [
    (
        20,
        f"{generate_text(20, 80, 'aa')} {generate_text(20, 70, 'bb')} {generate_text(20, 45, 'cc')}",
        None,
    ),
    (21, generate_text(21, 2000), "aa"),
    (22, generate_text(21, 2000).upper() + " ka", "aa"),
    (23, f"{generate_text(23)} {BENCHMARK_ITEM} {generate_text(24)}", "aa"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(
        documents(spark, CLEAN_ROWS + INJECTED_ROWS + make_edge_case_rows(5000))
    )
    with_sources(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (None, None)]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tables(spark, data_dir) -> list:
    """Return the input DataFrame followed by the output of each stage."""
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialise(stage(spark, tables[-1], data_dir), name))
    return tables


def test_each_filter_drops_only_targeted_rows(tables):
    id_counts = [
        Counter(doc_id for (doc_id,) in collect_rows(table.select("doc_id")))
        for table in tables[:4]
    ]
    removed_ids = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert removed_ids == [
        Counter([1, 2, 3, 4, None, 20]),
        Counter([6, 22]),
        Counter([23]),
    ]


def test_mixing_upsamples_minority_languages_and_sharding_preserves_rows(tables):
    before, after = (
        Counter(collect_rows(table.select("lang"))) for table in tables[3:5]
    )
    assert after["aa",] < before["aa",] and after["cc",] > before["cc",]
    assert_same_rows(tables[5].drop("shard", "slot"), tables[4])
    assert all(table.dtypes == tables[0].dtypes for table in tables[:5])


def test_run_matches_staged_output_despite_executor_loss(
    spark, data_dir, tables, monkeypatch
):
    simulate_executor_loss_after_writes(spark, monkeypatch)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), tables[-1])


def test_cli_writes_final_stage_as_shards(spark, data_dir, tables, folder):
    corpus_pipeline.main(["--tables", data_dir, "--output", folder])
    assignment_columns = ["doc_id", "shard", "slot"]
    assert_same_rows(
        spark.read.parquet(folder).select(assignment_columns),
        tables[-1].select(assignment_columns),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert materialise(
        stage(spark, with_sources(documents(spark, [])), data_dir), name
    ).isEmpty()


def test_language_filter_without_labels_drops_only_texts_with_no_letters(
    spark, data_dir
):
    docs = documents(spark, [(1, "ka", None), (2, "12", None), (3, None, None)])
    assert collect_rows(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    ) == [(1, "ka", None)]
