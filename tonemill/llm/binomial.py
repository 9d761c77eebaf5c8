"""Exact binomial tail probabilities and confidence bounds, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.arrays import let

_BISECTION_STEPS = 50


def binomial_cdf(successes: Column, trials: Column, p: Column | float) -> Column:
    """Return the probability of at most ``successes``, summed in log space to avoid underflow.

    By Hoeffding's inequality, terms more than ``5 * sqrt(trials)`` from the largest are negligible
    at double precision. Skipping them keeps a row to a few megabytes even for billions of trials.
    """
    p = F.lit(p)
    log_odds = F.log(p) - F.log1p(-p)
    mean = F.floor(trials * p)
    half_width = F.ceil(5 * F.sqrt(trials)) + 1
    k_min = F.greatest(F.least(successes, mean) - half_width, F.lit(0))
    k_max = F.least(successes, mean + half_width)

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log((trials - k + 1) / k) + log_odds
        log_total = F.greatest(acc["total"], log_term) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def sum_terms(log_term: Column) -> Column:
        initial = F.struct(log_term.alias("term"), log_term.alias("total"))
        return F.aggregate(
            F.array_remove(F.sequence(k_min, k_max), k_min), initial, add_term
        )["total"]

    log_binom_coeff = (
        _log_factorial(trials) - _log_factorial(trials - k_min) - _log_factorial(k_min)
    )
    return F.exp(
        let(log_binom_coeff + k_min * log_odds + trials * F.log1p(-p), sum_terms)
    )


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: Column
) -> Column:
    """Return the Clopper-Pearson upper bound: the smallest p whose CDF is at most ``alpha``."""

    def bisection_step(bound: Column, step: Column) -> Column:
        def update_bound(p: Column) -> Column:
            return F.when(binomial_cdf(successes, trials, p) <= alpha, p).otherwise(
                bound
            )

        return let(bound - F.pow(0.5, step), update_bound)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(1.0), bisection_step
    )


def _log_factorial(count: Column) -> Column:
    """Return log(count!). Above 20, where factorial overflows, use Stirling's series (12 digits)."""

    def evaluate(n: Column) -> Column:
        correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
        stirling = (n + 0.5) * F.log(n) - n + math.log(2 * math.pi) / 2 + correction
        return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)

    return let(count.cast("double"), evaluate)
