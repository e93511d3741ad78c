"""Hypergeometric tail probability, computed in log space to avoid overflow on long documents."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The largest number whose factorial fits in a bigint.
_LARGEST_EXACT_FACTORIAL = 20


def log_factorial(n: Column) -> Column:
    """Compute ``ln(n!)`` exactly up to 20, and by Stirling's series (accurate to 1e-12) above."""
    x = n.cast("double")
    correction = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    stirling = (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + correction
    exact = F.log(F.factorial(n.cast("int")))
    return F.when(n <= _LARGEST_EXACT_FACTORIAL, exact).otherwise(stirling)


def hypergeometric_tail(
    n: Column, successes: Column, draws: Column, k: Column
) -> Column:
    """Return P(X >= k) for ``draws`` without replacement from ``n`` items with ``successes``."""
    failures_minus_draws = n - successes - draws
    log_first_term = _sum_of_log_factorials(successes, n - successes, draws, n - draws)
    log_first_term -= _sum_of_log_factorials(
        n, k, successes - k, draws - k, failures_minus_draws + k
    )

    def add_next_term(state: Column, i: Column) -> Column:
        ratio = (successes - i + 1) / i * (draws - i + 1) / (failures_minus_draws + i)
        return _tail_state(state.log_term + F.log(ratio), state.tail)

    max_k = F.least(successes, draws)
    tail = F.aggregate(
        F.sequence(k + 1, max_k), _tail_state(log_first_term, F.lit(0.0)), add_next_term
    ).tail
    return (
        F.when(k <= F.greatest(F.lit(0), -failures_minus_draws), 1.0)
        .when(k > max_k, 0.0)
        .when(k == max_k, F.exp(log_first_term))
        .otherwise(F.least(tail, F.lit(1.0)))
    )


def _sum_of_log_factorials(*numbers: Column) -> Column:
    return F.aggregate(
        F.array(*numbers), F.lit(0.0), lambda acc, n: acc + log_factorial(n)
    )


def _tail_state(log_term: Column, previous_tail: Column) -> Column:
    return F.struct(
        log_term.alias("log_term"), (previous_tail + F.exp(log_term)).alias("tail")
    )
