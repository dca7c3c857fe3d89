"""Corpus resampling to match target token shares by domain and by source.

A document belongs to every domain with some probability, and to one source, so its sampling rate
(the expected number of copies) affects several totals at once. Rates are fitted by projected
gradient descent to minimise the squared error between the expected token totals and the targets.
Each step is one aggregation over the document memberships. Domains are assumed to be few, while
sources stay in a DataFrame and can have any cardinality. Only built-in Spark functions are used.
"""

import json
import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    sign,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from roadtick.llm.domains import DomainClassifier, total
from roadtick.llm.rows import identity, join_by_identity, uniform
from roadtick.toolkit import joins
from roadtick.workspace import ScratchTables, materialise

Weights = Mapping[str | None, float]

# Line search candidates, evaluated together in each step. Small sizes are stable; overlapping
# totals need the larger ones.
_STEP_SIZES = (0.5, 1.0, 1.5, 2.0, 4.0, 16.0, 64.0)
_MAX_STEPS = 60
_TOLERANCE = 5e-5

# Warn when a total misses its target by more than this fraction and by more than one token.
_MISSED_TARGET_TOLERANCE = 0.01

# A source row with its update history counts as this many rows towards the broadcast limit.
_NARROW_ROWS_PER_SOURCE = 20

# Index of the source share in a document's shares array. The domain shares follow it.
_SOURCE_INDEX = 0


class MissedTargetWarning(UserWarning):
    """The fitted rates miss the token target of at least one domain or source."""


class TokenTotals(NamedTuple):
    """Token counts for a domain or source: in the corpus, targeted, and at the fitted rates."""

    available: float
    target: float
    expected: float


class _StepMetrics(NamedTuple):
    """A step's ``loss``, and the maximum relative error (``miss``) and ``change`` of any total."""

    loss: float
    miss: float
    change: float


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates``, with token totals per domain and per ``source`` column value.

    ``sources`` has one row per ``source``, with the ``TokenTotals`` fields as its other columns.
    """

    rates: DataFrame
    domains: dict[str, TokenTotals]
    source: str | None
    sources: DataFrame

    def plan(self, seed: int = 0) -> DataFrame:
        """Return the sampling plan, with one row per distinct document.

        Each row has ``doc_id``, ``source``, ``n_tokens``, ``rate`` and ``copies``, which is the
        rate after stochastic rounding. ``posterior`` lists the domain probabilities in domain name
        order, and ``domain`` is the most likely one, with ties going to the first.
        """
        domains = lit(list(self.domains)).cast("array<string>")
        best_index = array_position("posterior", array_max("posterior")).cast("int") - 1
        domain = get(domains, best_index).alias("domain")
        return self.rates.select(
            "key.doc_id",
            "key.source",
            "n_tokens",
            domain,
            "posterior",
            "rate",
            _sample_copy_count(seed),
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample the fitted ``docs``, repeating rows unchanged per the ``plan`` copy counts."""
        copies_df = self.rates.select("key", _sample_copy_count(seed))
        keyed_df = docs.select(
            _build_row_key(docs, self.source), struct("*").alias("row")
        )
        explode_copies = explode(array_repeat(lit(0), col("copies")))
        return (
            join_by_identity(keyed_df, copies_df, "key", "inner")
            .select("row", explode_copies)
            .select("row.*")
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Weights | None = None,
    source: str | None = None,
    source_weights: Weights | None = None,
    tokens: float | None = None,
    max_rate: float | None = None,
) -> Mixture:
    """Fit non-negative sampling rates that allocate ``tokens`` across domains by ``weights``.

    If ``source`` names a column, tokens are also allocated across its values by ``source_weights``.
    Each value has its own target, including null, which is keyed by ``None``. Domains and sources
    omitted from the weights get no tokens. Weights default to the square roots of the current token
    counts, which upsamples small groups, and ``tokens`` defaults to the corpus total.

    Rates are uncapped unless ``max_rate`` is set. A ``MissedTargetWarning`` is issued if targets
    are missed because of the cap, conflicting targets or the iteration limit. The returned totals
    show the size of the error.

    Rates are initialised to 1. Documents without words keep that rate, as do all documents if there
    are no domains and no source. Duplicate rows are counted and sampled once per occurrence.
    """
    memberships = classifier.memberships(
        docs.select(_build_row_key(docs, source), "text")
    )
    memberships = materialise(memberships, "memberships")
    features_df = memberships.withColumns(
        {
            "tokens": col("n_tokens") * col("repeats"),
            "source": col("key.source"),
            "in_source": lit(1.0 if source else 0.0),
        }
    )
    with ScratchTables(docs.sparkSession) as scratch:
        totals_df = scratch.materialise(
            _compute_expected_totals(features_df, [lit(1.0)]), "totals"
        )
        [available] = _collect_domain_totals(totals_df, 1, len(classifier.domains))
        targets = _compute_domain_targets(
            dict(zip(classifier.domains, available)), weights, tokens
        )
        sources = scratch.materialise(
            _compute_source_targets(totals_df, source_weights, tokens), "sources"
        )
        rates, expected, sources = _optimise_rates(
            features_df, available, targets, sources, max_rate, scratch
        )
    domains = dict(
        zip(classifier.domains, map(TokenTotals, available, targets, expected))
    )
    _report_missed_targets(domains, sources)
    return Mixture(rates, domains, source, sources)


def _report_missed_targets(domains: dict[str, TokenTotals], sources: DataFrame) -> None:
    messages = [
        f"domain {name!r} gets {expected:.0f} tokens for a target of {target:.0f}"
        for name, (_, target, expected) in domains.items()
        if abs(expected - target) > max(_MISSED_TARGET_TOLERANCE * target, 1)
    ]
    error = F.abs(col("expected") - col("target"))
    missed_df = sources.filter(
        error > greatest(_MISSED_TARGET_TOLERANCE * col("target"), lit(1.0))
    )
    count, worst = missed_df.agg(
        F.count("*"), max_by(struct(*missed_df.columns), error)
    ).first()
    if count:
        messages.append(
            f"source {worst.source!r}, the furthest off of {count}, gets {worst.expected:.0f} "
            f"tokens for a target of {worst.target:.0f}"
        )
    if messages:
        warnings.warn(
            f"Missed targets: {'; '.join(messages)}.", MissedTargetWarning, stacklevel=3
        )


def _optimise_rates(
    features_df: DataFrame,
    available: list[float],
    targets: list[float],
    sources: DataFrame,
    max_rate: float | None,
    scratch: ScratchTables,
) -> tuple[DataFrame, list[float], DataFrame]:
    """Return the rows with their optimised ``rate``, and the resulting domain and source totals.

    Each squared error is normalised by the size of its total so that small groups still matter.
    Iteration continues while any total is off target and any total is still changing, however small
    those totals are.
    """
    scales = [max(*pair, 1.0) for pair in zip(available, targets)]
    source_scale = greatest("available", "target", lit(1.0))
    source_residual = (col("target") - col("expected")) / source_scale
    n_sources = sources.count()

    def evaluate_step(
        current: list[float], previous: list[float], source_row: Row
    ) -> _StepMetrics:
        loss, max_error, max_change = source_row
        for curr, prev, initial, target, scale in zip(
            current, previous, available, targets, scales
        ):
            loss += (curr - target) ** 2 / scale
            max_error = max(max_error, abs(curr - target) / scale)
            max_change = max(max_change, abs(curr - prev) / max(initial, prev, 1.0))
        return _StepMetrics(loss, max_error, max_change)

    def aggregate_source_metrics(current: Column) -> Column:
        """Build an aggregate expression for the ``_StepMetrics`` of the sources only."""
        error, delta = (F.abs(current - col(name)) for name in ("target", "expected"))
        change = delta / greatest("available", "expected", lit(1.0))
        aggs = (
            F.sum(error * error / source_scale),
            F.max(error / source_scale),
            F.max(change),
        )
        return struct(*map(zeroifnull, aggs))

    # An upper bound on the curvature along each document's rate gives it a safe step size.
    curvature = _dot_posterior(
        _json_literal([initial / scale for initial, scale in zip(available, scales)])
    )
    curvature += zeroifnull(col("available") / source_scale)
    inverse_curvature = zeroifnull(try_divide(sign("tokens"), curvature))
    totals_per_token = 2 if targets and n_sources else 1

    def apply_update(rate: Column, step: Column) -> Column:
        """Update a rate. High rates change proportionally, so any value takes only a few steps."""
        step_scale = greatest("mobility", sign("tokens") * rate / totals_per_token)
        uncapped_rate = greatest(rate + step * step_scale, lit(0.0))
        return (
            uncapped_rate if max_rate is None else least(uncapped_rate, lit(max_rate))
        )

    def replay_updates(updates: list[list[float]], sources: DataFrame) -> DataFrame:
        """Recompute rates from the update history, which is cheaper than storing them each step."""
        steps = transform(
            _json_literal(updates, "array<array<double>>"),
            lambda update, i: _dot_posterior(update) + zeroifnull(get("moves", i)),
        )
        joined_df = _join_sources(features_df, sources, n_sources).withColumn(
            "mobility", inverse_curvature
        )
        return joined_df.withColumn("rate", aggregate(steps, lit(1.0), apply_update))

    indices = range(len(_STEP_SIZES))
    candidate_rates = [
        apply_update(col("rate"), step_size * col("slope")) for step_size in _STEP_SIZES
    ]
    source_aggs = [aggregate_source_metrics(col("reached")[i]) for i in indices]
    updates, expected, totals_df, progress = [], available, sources, math.inf
    while len(updates) < _MAX_STEPS and progress > _TOLERANCE:
        residuals = [
            (target - curr) / scale
            for target, curr, scale in zip(targets, expected, scales)
        ]
        direction = _dot_posterior(_json_literal(residuals)) + zeroifnull(
            source_residual
        )
        sums_df = _compute_expected_totals(
            replay_updates(updates, sources).withColumn("slope", direction),
            candidate_rates,
        )
        previous_df = totals_df
        totals_df = scratch.materialise(
            _join_source_targets(sums_df, sources), "totals"
        )
        scratch.release(previous_df)
        domain_totals = _collect_domain_totals(
            totals_df, len(candidate_rates), len(targets)
        )
        sources = totals_df.filter(col("place") == _SOURCE_INDEX)
        source_metrics = sources.agg(*source_aggs).first()

        metrics = [
            evaluate_step(domain_totals[i], expected, source_metrics[i])
            for i in indices
        ]
        best = min(indices, key=lambda i: metrics[i].loss)
        step_size, expected = _STEP_SIZES[best], domain_totals[best]
        progress = min(metrics[best].miss, metrics[best].change)
        updates.append([step_size * residual for residual in residuals])
        sources = sources.select(
            "source",
            "available",
            "target",
            col("reached")[best].alias("expected"),
            array_append("moves", step_size * source_residual).alias("moves"),
        )
    sources = materialise(sources, "sources")
    return replay_updates(updates, sources), expected, sources.drop("moves")


def _join_sources(
    features_df: DataFrame, sources: DataFrame, n_sources: int
) -> DataFrame:
    """Left join the source columns, using a broadcast or salted join to avoid skew."""
    if n_sources * _NARROW_ROWS_PER_SOURCE <= joins.BROADCAST_ROW_LIMIT:
        return joins.join_lookup(features_df, broadcast(sources), "source", "left")
    return joins.join_salted(features_df, sources, "source", "key", "left")


def _compute_expected_totals(
    features_df: DataFrame, candidate_rates: list[Column]
) -> DataFrame:
    """Sum the expected tokens per domain and source into ``reached``, one entry per candidate rate.

    Domains are identified by their ``place`` index. Source rows have ``place == _SOURCE_INDEX``.
    """
    token_cols = {
        f"drawn_{i}": rate * col("tokens") for i, rate in enumerate(candidate_rates)
    }
    shares = concat(array("in_source"), "posterior")
    sums = (F.sum(col(name) * col("share")) for name in token_cols)
    return (
        features_df.withColumns(token_cols)
        .select("source", *token_cols, posexplode(shares).alias("place", "share"))
        .filter(col("share") > 0)
        .groupBy(
            "place", when(col("place") == _SOURCE_INDEX, col("source")).alias("source")
        )
        .agg(array(*sums).alias("reached"))
    )


def _join_source_targets(totals_df: DataFrame, sources: DataFrame) -> DataFrame:
    indexed_sources = sources.withColumn("place", lit(_SOURCE_INDEX))
    return joins.join_lookup(totals_df, indexed_sources, ["place", "source"], "left")


def _collect_domain_totals(
    totals_df: DataFrame, n_candidates: int, n_domains: int
) -> list[list[float]]:
    """Collect the domain totals to the driver, as one list per candidate rate."""
    totals = dict(
        totals_df.filter(col("place") != _SOURCE_INDEX)
        .select("place", "reached")
        .collect()
    )
    positions = range(_SOURCE_INDEX + 1, _SOURCE_INDEX + 1 + n_domains)
    return [
        [totals[pos][i] if pos in totals else 0.0 for pos in positions]
        for i in range(n_candidates)
    ]


def _compute_domain_targets(
    available: Weights, weights: Weights | None, tokens: float | None
) -> list[float]:
    if weights is None:
        weights = {name: math.sqrt(size) for name, size in available.items()}
    elif weights.keys() - available.keys() or min(weights.values(), default=0) < 0:
        raise ValueError(
            f"Weights must be non-negative, and for some of {list(available)}."
        )
    budget = sum(available.values()) if tokens is None else tokens
    return [
        budget * weights.get(name, 0) / (sum(weights.values()) or 1)
        for name in available
    ]


def _compute_source_targets(
    totals_df: DataFrame, weights: Weights | None, tokens: float | None
) -> DataFrame:
    """Return each ``source`` with its ``TokenTotals`` fields at rate 1 and empty ``moves``."""
    sources = totals_df.filter(col("place") == _SOURCE_INDEX)
    sources = sources.select("source", col("reached")[0].alias("available"))
    if weights is None:
        sources = sources.withColumn("weight", sqrt("available"))
    else:
        records = [
            {"source": name, "weight": float(weight)}
            for name, weight in weights.items()
        ]
        weight_cols = inline(
            _json_literal(records, "array<struct<source: string, weight: double>>")
        )
        weights_df = totals_df.sparkSession.range(1).select(weight_cols)
        sources = joins.join_lookup(sources, weights_df, "source", "left")

    sums = (zeroifnull(F.sum(name)) for name in ("available", "weight"))
    matched_count = count_if(isnotnull("source") & isnotnull("weight"))
    n_matched, total_tokens, total_weight = sources.agg(matched_count, *sums).first()
    if weights and (
        n_matched < len(weights.keys() - {None}) or min(weights.values()) < 0
    ):
        raise ValueError(
            "Source weights must be non-negative, and for sources that occur."
        )
    budget = total_tokens if tokens is None else tokens
    return sources.select(
        "source",
        "available",
        (zeroifnull("weight") * budget / (total_weight or 1)).alias("target"),
        col("available").alias("expected"),
        _json_literal([]).alias("moves"),
    )


def _build_row_key(docs: DataFrame, source: str | None) -> Column:
    source_col = docs[source] if source else lit(None)
    return identity(docs).withField("source", source_col.cast("string")).alias("key")


def _sample_copy_count(seed: int) -> Column:
    return floor(col("rate") + uniform(lit(seed), "key")).cast("int").alias("copies")


def _dot_posterior(values: Column) -> Column:
    return total(
        zip_with("posterior", values, lambda probability, value: probability * value)
    )


def _json_literal(values: list, schema: str = "array<double>") -> Column:
    return from_json(lit(json.dumps(values)), schema)
