"""Brute-force reference implementations of riskflow's metrics on lists and NumPy arrays."""

import math

import numpy as np


def average_precision(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = np.sort(scores[labels == 1])
    if not len(positive_scores):
        return 0.0
    predicted_positives = len(scores) - np.searchsorted(
        np.sort(scores), positive_scores
    )
    true_positives = len(positive_scores) - np.searchsorted(
        positive_scores, positive_scores
    )
    return float(np.mean(true_positives / predicted_positives))


def as_float32(values):
    non_null_values = [value for value in values if value is not None]
    return np.array(non_null_values, dtype=np.float32).astype(np.float64)


def deciles(values):
    """Return decile edges, rounded so floating-point error cannot shift one off a data value."""
    return np.percentile(as_float32(values), np.arange(0, 101, 10)).round(6)


def population_stability_index(expected, actual, bin_edges=None):
    if not len(expected) or not len(actual):
        return 0.0
    bin_edges = deciles(expected) if bin_edges is None else bin_edges
    e, a = [
        np.histogram(as_float32(sample), bin_edges)[0] + 1e-6
        for sample in (expected, actual)
    ]
    e, a = e / e.sum(), a / a.sum()
    return float(np.sum((e - a) * np.log(e / a)))


def student_t_two_sided_p_value(t_value, dof):
    """Return one minus the integral of the Student's t density from -|t| to |t|."""
    points = np.linspace(0, min(abs(t_value), 200), 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * np.trapezoid(
        scale * (1 + points**2 / dof) ** (-(dof + 1) / 2), points
    )


def split(rows, cutoff):
    """Split the records before ``cutoff`` chronologically into training and holdout sets."""
    eligible_rows = [row for row in rows if row["loan_date"] < cutoff]
    eligible_rows.sort(key=lambda row: (row["loan_date"], row["row_id"]))
    train_size = len(eligible_rows) - len(eligible_rows) // 10
    return eligible_rows[:train_size], eligible_rows[train_size:]


def is_within_binomial_tolerance(count, trials, probability):
    """Return whether a binomial count is within five standard deviations of its expected value."""
    return abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )
