"""Closed-form statistics on aggregates: population stability index and Student's t p-values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    least,
    lit,
    ln,
    reflect,
    size,
    transform,
    when,
    zip_with,
)

# Added to every bin count to avoid log(0) for empty bins.
SMOOTHING = 1e-6

# Commons Math ships with every Spark distribution.
_BETA_FUNCTIONS = "org.apache.commons.math3.special.Beta"
# Above this many degrees of freedom, rounding error outweighs any change in the distribution.
_MAX_DOF = 2e8


def array_sum(values: Column | str) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def population_stability_index(
    expected_counts: Column, actual_counts: Column
) -> Column:
    """Compute the population stability index (PSI) from two arrays of histogram bin counts."""
    terms = zip_with(
        _smoothed_proportions(expected_counts),
        _smoothed_proportions(actual_counts),
        lambda expected, actual: (expected - actual) * ln(expected / actual),
    )
    return array_sum(terms)


def student_t_two_sided_p_value(t_value: Column, dof: Column) -> Column:
    """Compute the two-sided Student's t p-value for ``t_value`` with ``dof`` degrees of freedom.

    For very large samples ``dof / (dof + t**2)`` rounds to 1, so all but small p-values are
    computed as the complement of the central probability.
    """
    dof = least(dof, lit(_MAX_DOF))
    t_squared = t_value * t_value
    half = lit(0.5)

    def regularized_beta(*args: Column) -> Column:
        return reflect(lit(_BETA_FUNCTIONS), lit("regularizedBeta"), *args).cast(
            "double"
        )

    central_probability = regularized_beta(t_squared / (dof + t_squared), half, dof / 2)
    tail_probability = regularized_beta(dof / (dof + t_squared), dof / 2, half)
    return when(t_squared < 4, 1 - central_probability).when(
        t_squared >= 4, tail_probability
    )


def _smoothed_proportions(counts: Column) -> Column:
    total = array_sum(counts) + size(counts) * SMOOTHING
    return transform(counts, lambda count: (count + SMOOTHING) / total)
