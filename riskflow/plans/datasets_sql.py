"""Expected results of the ``datasets`` queries, in DuckDB SQL."""

from riskflow.plans.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_NUMBERS,
    MONTHLY_CUTOFFS,
    holdout_split_sql,
)
from riskflow.schemas import FEATURES


def _standardize_sql(name: str) -> str:
    mean = f"avg({name}) FILTER (NOT is_test) OVER ()"
    stddev = f"stddev_pop({name}) FILTER (NOT is_test) OVER ()"
    return f"({name} - {mean}) / coalesce(nullif({stddev}, 0), 1) AS {name}"


_SPLIT_NAME = "IF(is_test, 'test', 'train') AS split_name"

YEARLY_LABEL_RATES = """
SELECT CAST(year(loan_date) AS INTEGER) AS loan_year,
       ((2000000 * sum(label) + count(*)) // (2 * count(*))) / 1e6 AS label_rate,
       count(*) AS row_count
FROM training_rows
GROUP BY loan_year
"""

ROWS_BEFORE_CUTOFF = f"""
SELECT row_id, loan_date, label, {", ".join(f"CAST({f} AS FLOAT) AS {f}" for f in FEATURES)}
FROM training_rows
WHERE loan_date < DATE '2026-04-01'
"""

TIME_ORDINALS = """
SELECT row_id, loan_date, row_number() OVER (ORDER BY loan_date, row_id) - 1 AS ordinal
FROM training_rows
"""

HOLDOUT_SPLIT = (
    f"SELECT row_id, loan_date, label, {_SPLIT_NAME} FROM {holdout_split_sql()}"
)

STRATIFIED_FOLDS = f"""
SELECT row_id, label, CAST(
    3 * (row_number() OVER (class ORDER BY loan_date, row_id) - 1) // count(*) OVER class AS INTEGER
) AS fold
FROM {holdout_split_sql()}
WHERE NOT is_test
WINDOW class AS (PARTITION BY label)
"""

CLASS_BALANCE = f"""
SELECT {_SPLIT_NAME}, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       avg(label) AS positive_ratio,
       (row_count - positives) / nullif(positives, 0) AS positive_weight,
       CAST(count(DISTINCT label) AS INTEGER) AS n_classes
FROM {holdout_split_sql()}
GROUP BY is_test
"""

HOLDOUT_OVERLAP = f"""
SELECT label, count(*) AS test_size, count(*) FILTER (has_twin) AS with_twin,
       count(*) FILTER (has_agreeing_twin) AS with_agreeing_twin
FROM (
    SELECT *, bool_or(NOT is_test) OVER (PARTITION BY {FEATURE_COLUMNS}) AS has_twin,
           bool_or(NOT is_test) OVER (PARTITION BY {FEATURE_COLUMNS}, label) AS has_agreeing_twin
    FROM {holdout_split_sql()}
)
WHERE is_test
GROUP BY label
"""

MONTHLY_SPLITS = f"""
SELECT training_cutoff,
       count(*) FILTER (NOT is_test) AS train_size, count(*) FILTER (is_test) AS test_size,
       avg(label) FILTER (NOT is_test) AS train_ratio, avg(label) FILTER (is_test) AS test_ratio,
       (1 - train_ratio) / nullif(train_ratio, 0) AS positive_weight,
       min(loan_date) FILTER (is_test) AS test_start
FROM {MONTHLY_CUTOFFS} LEFT JOIN {holdout_split_sql(MONTHLY_CUTOFFS)} USING (training_cutoff)
GROUP BY training_cutoff
"""

FEATURE_SCALES = f"""
SELECT feature, feature_no, avg(value) AS mean_value, stddev_pop(value) AS std_value,
       coalesce(nullif(std_value, 0), 1) AS scale_value
FROM (UNPIVOT {holdout_split_sql()} ON {FEATURE_COLUMNS} INTO NAME feature VALUE value)
JOIN {FEATURE_NUMBERS} USING (feature)
WHERE NOT is_test
GROUP BY feature, feature_no
"""

STANDARDIZED_ROWS = f"""
SELECT row_id, {_SPLIT_NAME}, {", ".join(map(_standardize_sql, FEATURES))} FROM {holdout_split_sql()}
"""

REQUEST_BATCHES = f"""
SELECT ordinal // 1001 AS batch_no, CAST(ordinal % 1001 AS INTEGER) AS instance_no,
       {FEATURE_COLUMNS}
FROM (
    SELECT *, row_number() OVER (ORDER BY loan_date, row_id) - 1 AS ordinal
    FROM training_rows
    WHERE loan_date > DATE '2025-06-01'
)
"""

DRIFT_BATCH = f"SELECT * EXCLUDE (batch_no) FROM ({REQUEST_BATCHES}) WHERE batch_no = 0"

FETCHED_DATE_RANGE = f"""
SELECT row_id, {FEATURE_COLUMNS}, label, loan_date
FROM training_rows
WHERE loan_date BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
"""
