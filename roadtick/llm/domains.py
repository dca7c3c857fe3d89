"""Estimate each document's domain probabilities with naive Bayes over hashed word features.

Training and prediction use only Spark's built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from roadtick.llm.rows import sample_per_label
from roadtick.toolkit.joins import broadcast_if_small
from roadtick.workspace import ScratchTables, materialise

_NUM_FEATURES = 2**16

# Weight of the cross-domain mean when smoothing each domain's word frequencies.
_SMOOTHING = 0.1

# The broadcast row threshold assumes roughly this many numeric values per row.
_VALUES_PER_NARROW_ROW = 4


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with an array of per-domain ``log_likelihoods`` per hashed ``feature``."""

    domains: tuple[str, ...]
    weights: DataFrame

    def memberships(self, texts: DataFrame) -> DataFrame:
        """Compute ``repeats``, ``n_tokens`` and ``posterior`` from ``text`` per struct ``key``.

        ``repeats`` is the key's row count, and tokens are whitespace-separated words.
        ``posterior`` has a probability for each of the ``domains``, and is uniform for null, empty
        or entirely out-of-vocabulary text. Words are far from independent, so the summed
        log-likelihood is divided by the square root of the token count.
        """
        # Project the key first; in the same select as the generator it is recomputed per word.
        key_columns = texts.schema["key"].dataType.names
        words = texts.select("key.*", "text").select(
            *key_columns, posexplode_outer(_tokenise_text()).alias("place", "word")
        )
        equivalent_rows = _NUM_FEATURES * len(self.domains) // _VALUES_PER_NARROW_ROW
        weights = broadcast_if_small(self.weights, equivalent_rows)
        weighted = words.withColumn("feature", _hash_word_feature()).join(
            weights, "feature", "left"
        )

        row_count = count_if(coalesce("place", lit(0)) == 0)
        n_tokens = call_function("div", count("word"), row_count)
        scale = row_count * sqrt(greatest(n_tokens, lit(1)))
        logits = [
            coalesce(F.sum(col("log_likelihoods")[domain_index]), lit(0.0)) / scale
            for domain_index in range(len(self.domains))
        ]
        scored = weighted.groupBy(*key_columns).agg(
            struct(*key_columns).alias("key"),
            row_count.alias("repeats"),
            n_tokens.alias("n_tokens"),
            array(*logits).cast("array<double>").alias("evidence"),
        )
        odds = transform("evidence", lambda value: exp(value - array_max("evidence")))
        posterior = transform("odds", lambda value: value / total(col("odds")))
        return scored.withColumn("odds", odds).select(
            "key", "repeats", "n_tokens", posterior.alias("posterior")
        )


def train_domain_classifier(
    labelled: DataFrame, texts_per_domain: int = 1000, seed: int = 0
) -> DomainClassifier:
    """Train on the ``text`` and ``domain`` columns, skipping rows with no words or no domain.

    At most ``texts_per_domain`` distinct texts are sampled per domain. Texts are not truncated.
    """
    examples = labelled.select(col("domain").alias("label"), "text")
    words = sample_per_label(examples, texts_per_domain, seed).select(
        "label", explode(_tokenise_text()).alias("word")
    )
    with ScratchTables(labelled.sparkSession) as scratch:
        counts = words.groupBy("label", _hash_word_feature().alias("feature")).count()
        counts = scratch.materialise(counts, "domain-words")
        tokens_per_domain = dict(sorted(counts.groupBy("label").sum("count").collect()))

        frequencies = [
            F.sum(when(col("label") == domain, col("count")).otherwise(0)) / n_tokens
            for domain, n_tokens in tokens_per_domain.items()
        ]
        features = counts.groupBy("feature").agg(
            array(*frequencies).cast("array<double>").alias("frequencies")
        )
        smoothing_term = total(col("frequencies")) * (
            _SMOOTHING / max(len(tokens_per_domain), 1)
        )
        log_likelihoods = transform(
            "frequencies", lambda freq: log((1 - _SMOOTHING) * freq + smoothing_term)
        )
        weights = features.select("feature", log_likelihoods.alias("log_likelihoods"))
        return DomainClassifier(
            tuple(tokens_per_domain), materialise(weights, "domain-weights")
        )


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _tokenise_text() -> Column:
    return regexp_extract_all("text", lit(r"\S+"), 0)


def _hash_word_feature() -> Column:
    return when(isnotnull("word"), pmod(xxhash64("word"), lit(_NUM_FEATURES)))
