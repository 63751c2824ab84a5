"""DuckDB reference SQL for the queries in ``logs``."""

from riskflow.plans.shared_sql import (
    ALIASES,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    PRODUCTION,
    production_version_at_sql,
    score_rows_sql,
    to_utc_sql,
)
from riskflow.schemas import FEATURES

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_LOGGED_AT = to_utc_sql("logged_at")


def _extract_feature_sql(name: str) -> str:
    is_number = f"json_type(features, '$.{name}') IN {_NUMBER_TYPES}"
    return f"CASE WHEN {is_number} THEN CAST(features ->> '$.{name}' AS DOUBLE) END AS {name}"


LOGS_BY_DATE_RANGE = f"""
SELECT 'since' AS bounds, * FROM prediction_logs WHERE {_LOGGED_AT} >= DATE '2026-01-01'
UNION ALL
SELECT 'until', * FROM prediction_logs WHERE {_LOGGED_AT} <= DATE '2025-10-01'
UNION ALL
SELECT 'both', * FROM prediction_logs
WHERE {_LOGGED_AT} BETWEEN DATE '2025-10-01' AND DATE '2026-03-01'
"""

LOGGED_FEATURES = f"""
SELECT log_id, logged_at, model_version, {", ".join(map(_extract_feature_sql, FEATURES))}
FROM prediction_logs
"""

FIELD_PATHS = f"""
WITH RECURSIVE fields AS (
    SELECT log_id, field.key AS field_path, field.value, field.type
    FROM prediction_logs, json_each(features) field
    UNION ALL
    SELECT log_id, field_path || '.' || field.key, field.value, field.type
    FROM (SELECT log_id, field_path, value AS nested FROM fields WHERE type = 'OBJECT'),
         json_each(nested) field
)
SELECT model_version, field_path, count(DISTINCT log_id) AS row_count,
       count(DISTINCT log_id) FILTER (type IN {_NUMBER_TYPES}) AS number_count,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM fields JOIN prediction_logs USING (log_id)
WHERE type <> 'OBJECT'
GROUP BY model_version, field_path
"""

INSTANCE_NUMBERS = """
SELECT log_id, request_id, row_number() OVER (request ORDER BY log_id) - 1 AS instance_no,
       count(*) OVER request AS request_size, probability
FROM prediction_logs
WINDOW request AS (PARTITION BY request_id, CASE WHEN request_id IS NULL THEN log_id END)
"""

DAILY_TRAFFIC = f"""
SELECT CAST({_LOGGED_AT} AS DATE) AS log_date, model_version, endpoint, count(*) AS predictions,
       count(DISTINCT request_id) + count(*) FILTER (request_id IS NULL) AS requests,
       avg(probability) AS mean_probability, min(probability) AS min_probability,
       max(probability) AS max_probability
FROM prediction_logs
GROUP BY log_date, model_version, endpoint
"""

STALE_PREDICTIONS = f"""
SELECT model_version AS served_version, production_version, count(*) AS predictions,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT *, {production_version_at_sql(_LOGGED_AT)} AS production_version FROM prediction_logs)
WHERE model_version <> production_version
GROUP BY model_version, production_version
"""

_PRODUCTION_MODEL_INPUTS = f"""(
    SELECT log_id, {FEATURE_COLUMNS}, production.model_version
    FROM ({LOGGED_FEATURES}) JOIN {PRODUCTION} production ON list_bool_and([
        [{FEATURE_COLUMNS}][list_position({FEATURE_NAMES}, name)] IS NOT NULL
        FOR name IN feature_names
    ])
)"""

RESCORED_LOG = f"""
SELECT log_id, log.model_version AS logged_version, probability AS logged_probability,
       (SELECT model_version FROM {PRODUCTION}) AS new_version, score AS new_probability
FROM prediction_logs log LEFT JOIN {score_rows_sql(_PRODUCTION_MODEL_INPUTS)} USING (log_id)
"""

_WITHDRAWN_PREDICTIONS = f"""(
    SELECT log_id, request_id, logged_at, log.model_version AS withdrawn_version,
           deprecated.model_version AS restored_version, probability AS logged_probability
    FROM prediction_logs log, {ALIASES} production, {ALIASES} deprecated
    WHERE production.alias_name = 'production' AND deprecated.alias_name = 'deprecated'
      AND deprecated.model_version != production.model_version
      AND log.model_version = production.model_version AND logged_at >= production.since_time
)"""
_RESTORED_MODEL_INPUTS = f"""(
    SELECT log_id, restored_version AS model_version, {FEATURE_COLUMNS}
    FROM {_WITHDRAWN_PREDICTIONS}
    JOIN (SELECT log_id, {FEATURE_COLUMNS} FROM ({LOGGED_FEATURES})) USING (log_id)
    JOIN model_versions stored ON stored.model_version = restored_version
    WHERE list_bool_and([
        [{FEATURE_COLUMNS}][list_position({FEATURE_NAMES}, name)] IS NOT NULL
        FOR name IN feature_names
    ])
)"""

ROLLED_BACK_PREDICTIONS = f"""
SELECT answer.*, score AS restored_probability
FROM {_WITHDRAWN_PREDICTIONS} answer LEFT JOIN {score_rows_sql(_RESTORED_MODEL_INPUTS)} USING (log_id)
"""
