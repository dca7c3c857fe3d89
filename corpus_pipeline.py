"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return rows of ``docs`` with every
column unchanged, including any extra columns. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtick.llm.decontamination import drop_contaminated
from roadtick.llm.jobs import (
    SHARDS,
    fit_document_mixture,
    read_and_repartition,
    read_table,
)
from roadtick.llm.language_id import has_letter, train_language_identifier
from roadtick.llm.near_duplicates import drop_near_duplicates
from roadtick.llm.sharding import shuffle_into_shards
from roadtick.session import build_session
from roadtick.workspace import ScratchTables, materialise

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not at least half in one known language.

    The language model is trained on the rows with a ``lang`` label. If there are no labelled rows,
    every text that contains a letter is kept.
    """
    model = train_language_identifier(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    return docs.filter(model.identify()["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large domains and sources, upsample small ones; keep rows without words once."""
    return fit_document_mixture(docs).sample(docs)


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a random ``shard`` and ``slot``, overwriting those columns if they exist."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return a scan of the final output.

    Each stage's output is written as Parquet to the shared directory and released once the next
    stage's output is written.
    """
    docs = read_and_repartition(spark, sf_dir, "documents")
    with ScratchTables(spark) as scratch:
        for name, stage in STAGES:
            write = materialise if name == STAGES[-1][0] else scratch.materialise
            previous_docs, docs = docs, write(stage(spark, docs, sf_dir), name)
            scratch.release(previous_docs)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline over a folder of tables, and write one ``shard=<n>`` folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    options = parser.parse_args(arguments)
    shards = run(build_session(), options.tables).sortWithinPartitions("shard", "slot")
    shards.write.partitionBy("shard").parquet(options.output)


if __name__ == "__main__":
    main()
