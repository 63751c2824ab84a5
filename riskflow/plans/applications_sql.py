"""Expected results of the ``applications`` queries, in DuckDB SQL."""

from riskflow.functions.cells import MISSING_MARKERS
from riskflow.plans.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    PRODUCTION,
    parse_decimal_sql,
    score_rows_sql,
)
from riskflow.schemas import APPLICATION_COLUMNS, FEATURES, NUMERIC_COLUMNS


def _is_missing_sql(column: str) -> str:
    return f"({column} IS NULL OR {column} IN {MISSING_MARKERS})"


def _parse_number_sql(column: str) -> str:
    return f"""CASE
        WHEN lower({column}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE)
        WHEN lower({column}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE)
        ELSE {parse_decimal_sql(column)} END"""


def _rejection_reason_sql(name: str) -> str:
    checks = [f"WHEN {_is_missing_sql(name)} THEN 'missing'"]
    if name in NUMERIC_COLUMNS:
        checks.append(f"WHEN read_{name} IS NULL THEN 'not_numeric'")
    if name in FEATURES:
        in_int32_range = f"trunc(read_{name}) BETWEEN -2147483648 AND 2147483647"
        checks.append(f"WHEN NOT {in_int32_range} THEN 'out_of_range'")
    if name == "client_education":
        checks.append("WHEN read_education_days IS NULL THEN 'unknown_level'")
    if name == "defaulted":
        checks.append("WHEN coalesce(read_label, -1) NOT IN (0, 1) THEN 'bad_label'")
    return f"CASE {' '.join(checks)} END"


_RAW_COLUMNS = [*NUMERIC_COLUMNS, "client_income_type", "client_education", "defaulted"]
_EDUCATION_LEVEL = "replace(lower(client_education), ' ', '_')"
_EDUCATION_DAYS = f"""CASE {_EDUCATION_LEVEL}
    WHEN 'junior_secondary' THEN 3285 WHEN 'secondary' THEN 4380 WHEN 'graduation_dropout' THEN 5110
    WHEN 'graduation' THEN 5840 WHEN 'post_grad' THEN 6570 END"""
_TRAIN_TEST_UNION = """(
    SELECT 'train' AS source_file, * FROM applications_train
    UNION ALL BY NAME
    SELECT 'test' AS source_file, * FROM applications_test
)"""

NULL_NORMALIZED_CELLS = f"""
SELECT line_no, id,
       {", ".join(f"IF({_is_missing_sql(c)}, NULL, {c}) AS {c}" for c in APPLICATION_COLUMNS)},
       IF({_is_missing_sql("defaulted")}, NULL, defaulted) AS defaulted
FROM applications_train
"""

LABELLED_APPLICATIONS = f"""
SELECT 'train' AS source_file, line_no, line_no AS label_line_no, id, {", ".join(_RAW_COLUMNS)}
FROM applications_train
UNION ALL
SELECT 'test', test.line_no, labels.line_no, id, {", ".join(_RAW_COLUMNS)}
FROM applications_test test JOIN application_labels labels USING (id)
"""

LABEL_JOIN_ANOMALIES = f"""
SELECT id,
       count(*) FILTER (source_file = 'train') AS train_rows,
       count(*) FILTER (source_file = 'test') AS test_rows,
       count(*) FILTER (source_file = 'labels') AS label_rows,
       train_rows + test_rows * label_rows AS combined_rows,
       count(DISTINCT label) FILTER (label IN (0, 1)) = 2 AS conflicting
FROM (
    SELECT id, source_file, NULL AS label FROM {_TRAIN_TEST_UNION}
    UNION ALL
    SELECT id, 'labels', {_parse_number_sql("defaulted")} FROM application_labels
)
GROUP BY id
HAVING [train_rows, test_rows, label_rows] NOT IN ([1, 0, 0], [0, 1, 1])
"""

NUMERIC_CELLS = f"""
SELECT source_file, line_no, {", ".join(f"{_parse_number_sql(c)} AS {c}" for c in NUMERIC_COLUMNS)}
FROM {_TRAIN_TEST_UNION}
"""

COLUMN_PROFILES = f"""
WITH cells AS (
    SELECT source_file, line_no, unnest({list(NUMERIC_COLUMNS)}) AS column_name,
           unnest([{", ".join(NUMERIC_COLUMNS)}]) AS cell
    FROM {_TRAIN_TEST_UNION}
)
SELECT source_file, column_name,
       count(line_no) FILTER ({_is_missing_sql("cell")}) AS n_missing,
       count(line_no) FILTER (isfinite(number)) AS n_finite,
       count(line_no) FILTER (isinf(number)) AS n_infinite,
       count(line_no) - n_missing - n_finite - n_infinite AS n_junk,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean_value
FROM (
    SELECT source_file, unnest({list(NUMERIC_COLUMNS)}) AS column_name
    FROM (VALUES ('train'), ('test')) files(source_file)
)
LEFT JOIN (SELECT *, {_parse_number_sql("cell")} AS number FROM cells) USING (source_file, column_name)
GROUP BY source_file, column_name
"""

EDUCATION_SPELLINGS = f"""
SELECT client_education, {_EDUCATION_LEVEL} AS level_name, {_EDUCATION_DAYS} AS education_days,
       count(*) AS row_count
FROM {_TRAIN_TEST_UNION}
WHERE NOT {_is_missing_sql("client_education")}
GROUP BY client_education
"""

_VALIDATED_APPLICATIONS = f"""(
    WITH numbers AS (
        SELECT *, {", ".join(f"{_parse_number_sql(c)} AS read_{c}" for c in NUMERIC_COLUMNS)},
               {_EDUCATION_DAYS} AS read_education_days, {_parse_number_sql("defaulted")} AS read_label
        FROM ({LABELLED_APPLICATIONS})
    ),
    shifted AS (
        SELECT * REPLACE (read_age_days - IF(read_age_days > 11000, 3650, 0) AS read_age_days)
        FROM numbers
    )
    SELECT *, list_filter(
        [{", ".join(f"{{column_name: '{c}', reason: {_rejection_reason_sql(c)}}}" for c in _RAW_COLUMNS)}],
        lambda cell: cell.reason IS NOT NULL
    ) AS faults
    FROM shifted
)"""

REJECTED_APPLICATIONS = f"""
SELECT source_file, line_no, label_line_no, id,
       faults[1].column_name AS column_name, faults[1].reason AS reason
FROM {_VALIDATED_APPLICATIONS}
WHERE len(faults) > 0
"""

PREPARED_APPLICATIONS = f"""
SELECT *, DATE '2023-05-01' + CAST(row_id // 179 AS INTEGER) AS loan_date
FROM (
    SELECT row_number() OVER (ORDER BY source_file DESC, line_no, label_line_no) - 1 AS row_id, id,
           {", ".join(f"CAST(trunc(read_{c}) AS INTEGER) AS {c}" for c in (*FEATURES, "label"))}
    FROM {_VALIDATED_APPLICATIONS}
    WHERE len(faults) = 0
)
"""


def _feature_sql(name: str) -> str:
    value_sql = _EDUCATION_DAYS if name == "education_days" else _parse_number_sql(name)
    offset_sql = f"IF({value_sql} > 11000, 3650, 0)" if name == "age_days" else "0"
    return f"TRY_CAST(trunc({value_sql} - {offset_sql}) AS INTEGER) AS {name}"


_DERIVED_FEATURES = f"""(
    SELECT derived.*, model_version, list_filter(
        feature_names,
        lambda name: [{FEATURE_COLUMNS}][list_position({FEATURE_NAMES}, name)] IS NULL
    ) AS bad
    FROM (SELECT line_no, id, {", ".join(map(_feature_sql, FEATURES))} FROM applications_test) derived,
         {PRODUCTION}
)"""

APPLICATION_SCORES = f"""
SELECT line_no, record.id, record.model_version,
       nullif(array_to_string(record.bad, ','), '') AS bad_features, score AS probability
FROM {_DERIVED_FEATURES} record
LEFT JOIN {score_rows_sql(f"(SELECT * FROM {_DERIVED_FEATURES} WHERE len(bad) = 0)")} USING (line_no)
"""
