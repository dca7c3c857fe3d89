"""Ready-to-run corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Prediction jobs exclude one fold of the documents from training and flag it as
``held_out``, so accuracy can be evaluated directly from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from roadtick.llm.decontamination import contamination_report
from roadtick.llm.domains import train_domain_classifier
from roadtick.llm.language_id import train_language_identifier
from roadtick.llm.language_model import train_language_model
from roadtick.llm.main_text import extract_main_text
from roadtick.llm.mixing import Mixture, Weights, fit_mixture
from roadtick.llm.near_duplicates import near_duplicate_groups
from roadtick.llm.sharding import write_shards
from roadtick.llm.tasks import encode_utf8
from roadtick.llm.toxicity import train_toxicity_model
from roadtick.llm.vector_search import build_approximation_file, quantise
from roadtick.session import configure
from roadtick.sources.tables import repartition_small_input, table_path
from roadtick.workspace import new_folder_path

SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read all columns of a Parquet table."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def read_and_repartition(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small to give each core an input split."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS, folder: str | None = None
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return a manifest.

    ``size`` is the text's byte length plus one and ``text_crc32`` is its checksum. Null text is
    treated as empty.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(docs, folder or new_folder_path(spark, "shards"), shards)
    return sharded_df.select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and score every document."""
    held_out = _in_fold(0, of=5)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)
    docs = read_and_repartition(spark, data_dir, "documents")
    scored_df = docs.select("doc_id", held_out, model.score().alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs = read_and_repartition(spark, data_dir, "documents")
    return contamination_report(docs, read_table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on labelled documents and predict every document's language."""
    held_out = _in_fold(2, of=4)
    model = train_language_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    docs = read_and_repartition(spark, data_dir, "documents")
    predictions_df = docs.select("doc_id", held_out, model.identify().alias("found"))
    return predictions_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_and_repartition(spark, data_dir, "pages")
    articles = pages.select("page_id", "url", extract_main_text().alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours of each embedding whose id is divisible by ``query_every``."""
    index = build_approximation_file(
        quantise(read_table(spark, data_dir, "embeddings"))
    )
    return index.search(index.entries.filter(col("vec_id") % query_every == 0), k)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word-level hidden Markov model and compute each document's log probability."""
    held_out = _in_fold(1, of=5)
    docs = read_and_repartition(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    weights: Weights | None = None,
    source_weights: Weights | None = None,
    max_rate: float | None = None,
) -> DataFrame:
    """Compute each document's sampling rate and copy count to match domain and source weights."""
    docs = read_and_repartition(spark, data_dir, "documents")
    return fit_document_mixture(docs, weights, source_weights, max_rate).plan()


def fit_document_mixture(
    docs: DataFrame,
    weights: Weights | None = None,
    source_weights: Weights | None = None,
    max_rate: float | None = None,
) -> Mixture:
    """Fit sampling rates by ``source`` and by domain, using ``lang`` as the domain training label.

    Every document is classified from its text, even if its ``lang`` is null, wrong or only one of
    several languages it contains. Rates are uncapped unless ``max_rate`` is set. Warns if any
    target is missed.
    """
    classifier = train_domain_classifier(
        docs.select("text", col("lang").alias("domain"))
    )
    return fit_mixture(
        docs, classifier, weights, "source", source_weights, max_rate=max_rate
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group id."""
    groups = near_duplicate_groups(read_and_repartition(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes (CRC32) to the given fold. Null ids belong to no fold."""
    assigned_fold = crc32(col("doc_id").cast("string")) % of
    return assigned_fold.eqNullSafe(fold).alias("held_out")
