"""Estimate each signal's cycle length from observed traffic.

Vehicles leave an approach only on green, so their crossing times cluster in phase when taken modulo
the cycle length. The Rayleigh power measures that clustering. It depends only on the lags between
crossings, so one lag histogram per signal is enough to evaluate every candidate cycle.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    struct,
    unix_seconds,
    zeroifnull,
)

from roadtick.functions.clock import HOUR, window_index
from roadtick.operators.events import TICK_SECONDS
from roadtick.operators.moves import link_changes
from roadtick.operators.signals import select_signal_approaches, select_signal_plans
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.tasks import repartition_and_group, runs_in_tasks

# A detectable cycle must exceed two ticks (the Nyquist limit) and repeat this often in the data.
_MIN_CYCLE_SECONDS = 2 * TICK_SECONDS + 1
_MIN_REPEATS = 3

# Evidence is the negative log of a p-value bound under the null hypothesis of no periodicity. The
# best of all cycles needs a higher threshold than the planned one or a multiple of an accepted one.
_EVIDENCE_FOR_ANY = 14.0
_EVIDENCE_FOR_ONE = 6.0
_EVIDENCE_FOR_PLANNED_MULTIPLE = 1.0

_HARMONIC_MULTIPLES = (2, 3, 4)


def estimate_cycles(fixes: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each signal's ``crossings``, with ``planned_cycle`` and ``observed_cycle`` in seconds.

    ``observed_cycle`` and ``strength`` are null unless the traffic has significant periodicity.
    ``strength`` approaches 1 when all vehicles cross at the same phase. Lags are computed
    separately for each approach and hour, so the estimate tolerates signal drift.
    """
    approaches_df = select_signal_approaches(links, "to_node").toDF(
        "previous_link", "node"
    )
    second_of_hour = pmod(unix_seconds("time"), lit(HOUR)).alias("second")
    hourly_df = (
        join_lookup(link_changes(fixes), approaches_df, "previous_link")
        .groupBy(
            "node",
            "previous_link",
            window_index("time", HOUR).alias("hour"),
            second_of_hour,
        )
        .count()
        .groupBy("node", "previous_link", "hour")
        .agg(collect_list(struct("second", "count")).alias("seen"))
        .select("node", "seen.second", "seen.count")
    )
    lags_df = hourly_df.mapInPandas(
        lambda batches: map(_count_pairs_by_lag, batches),
        "node string, lag long, pairs long, own long",
    )
    lags_df = lags_df.groupBy("node", "lag").agg(
        F.sum("pairs").alias("pairs"), F.sum("own").alias("own")
    )

    plans_df = select_signal_plans(nodes).select(
        "node", col("cycle_seconds").alias("planned_cycle")
    )
    by_signal = repartition_and_group(lags_df.join(plans_df, "node", "left"), "node")
    estimates_df = by_signal.applyInPandas(
        _estimate_signal_cycle,
        "node string, crossings long, observed_cycle long, strength double",
    )
    signals_df = approaches_df.select("node").distinct().join(plans_df, "node", "full")
    return signals_df.join(estimates_df, "node", "left").select(
        "node",
        zeroifnull("crossings").alias("crossings"),
        "planned_cycle",
        *estimates_df.columns[2:]
    )


@runs_in_tasks
def _count_pairs_by_lag(hours: pd.DataFrame) -> pd.DataFrame:
    """Count ordered crossing ``pairs`` and self-pairs (``own``) per node and lag."""
    histograms = []
    for node, node_pdf in hours.groupby("node"):
        power = sum(
            np.abs(np.fft.rfft(np.bincount(seconds, counts), 2 * HOUR)) ** 2
            for seconds, counts in zip(node_pdf["second"], node_pdf["count"])
        )
        pair_counts = np.rint(np.fft.irfft(power)[:HOUR]).astype(np.int64)
        pair_counts[1:] *= 2
        lags = np.flatnonzero(pair_counts)
        num_crossings = sum(map(sum, node_pdf["count"]))
        columns = {
            "node": node,
            "lag": lags,
            "pairs": pair_counts[lags],
            "own": num_crossings * (lags == 0),
        }
        histograms.append(pd.DataFrame(columns))
    return pd.concat(histograms)


class _Spectrum(NamedTuple):
    """The Rayleigh ``power`` and ``evidence`` score for each of the candidate ``cycles``."""

    cycles: np.ndarray
    power: np.ndarray
    evidence: np.ndarray

    def best_near(self, cycle: float, tolerance: float) -> tuple[int, float]:
        """Return the highest-power cycle within ``tolerance`` of ``cycle``, and its evidence."""
        nearby_indices = np.flatnonzero(np.abs(self.cycles - cycle) <= tolerance)
        if not len(nearby_indices):
            return 0, 0.0
        peak_index = nearby_indices[self.power[nearby_indices].argmax()]
        return self.cycles[peak_index], self.evidence[peak_index]


def _estimate_signal_cycle(lags: pd.DataFrame) -> pd.DataFrame:
    num_crossings = lags["own"].sum()
    num_pairs = lags["pairs"].sum()
    planned_cycle = lags["planned_cycle"].iloc[0]
    spectrum = _compute_spectrum(lags, planned_cycle)
    cycle = _choose_cycle(spectrum, planned_cycle)
    strength = None
    if cycle:
        # Strength is the mean cosine of the phase difference between distinct crossings.
        strength = (spectrum.power[spectrum.cycles == cycle][0] - num_crossings) / (
            num_pairs - num_crossings
        )
    return pd.DataFrame([(lags["node"].iloc[0], num_crossings, cycle, strength)])


def _compute_spectrum(lags: pd.DataFrame, planned_cycle: float) -> _Spectrum:
    """Compute the spectrum for all detectable whole-second cycles, plus the planned cycle."""
    lag = lags["lag"].to_numpy()
    pair_counts = lags["pairs"].to_numpy()
    num_crossings = lags["own"].sum()
    cycles = np.arange(_MIN_CYCLE_SECONDS, lag.max() // _MIN_REPEATS + 1)
    cycles = (
        np.union1d(cycles, [int(planned_cycle)])
        if planned_cycle >= _MIN_CYCLE_SECONDS
        else cycles
    )
    power = np.cos(2 * np.pi * lag / cycles[:, None]) @ pair_counts

    # Platoons and rush hours add broadband power, so compare each cycle with the noise floor of
    # nearby frequencies. For independent crossings, the expected power equals the crossing count.
    power_by_frequency = np.fft.rfft(np.bincount(lag, pair_counts), 2 * HOUR).real
    bands = [(HOUR // cycle, 3 * HOUR // cycle + 1) for cycle in cycles.tolist()]
    noise_floor = {
        band: max(np.median(power_by_frequency[slice(*band)]), num_crossings)
        for band in set(bands)
    }
    ratio = np.maximum(power / [noise_floor[band] for band in bands], 1)

    # Under the null hypothesis, the ratio is a mean of about this many exponential variables.
    effective_samples = float(num_crossings) ** 2 / pair_counts.sum()
    return _Spectrum(cycles, power, effective_samples * (ratio - 1 - np.log(ratio)))


def _choose_cycle(spectrum: _Spectrum, planned_cycle: float) -> int | None:
    """Return the best-supported cycle or, if it is a harmonic, its longest supported multiple."""
    _, planned_evidence = spectrum.best_near(planned_cycle, 0)
    if planned_evidence >= _EVIDENCE_FOR_ONE:
        # Prefer the planned cycle unless a nearby length has much stronger evidence.
        nearby_cycle, nearby_evidence = spectrum.best_near(
            planned_cycle, planned_cycle / 10
        )
        cycle = (
            nearby_cycle
            if nearby_evidence > 2 * planned_evidence + _EVIDENCE_FOR_ANY
            else int(planned_cycle)
        )
    elif spectrum.evidence.max(initial=0) >= _EVIDENCE_FOR_ANY:
        peak_cycle = spectrum.cycles[spectrum.evidence.argmax()]
        cycle, _ = spectrum.best_near(peak_cycle, peak_cycle / 20)
    else:
        return None

    for multiple in reversed(_HARMONIC_MULTIPLES):
        matches_plan = abs(multiple * cycle - planned_cycle) <= multiple / 2
        if matches_plan and planned_evidence >= _EVIDENCE_FOR_PLANNED_MULTIPLE:
            return int(planned_cycle)
        longer_cycle, evidence = spectrum.best_near(multiple * cycle, multiple / 2)
        if evidence >= _EVIDENCE_FOR_ONE:
            return longer_cycle
    return cycle
