"""DuckDB reference SQL for the queries in ``requests``."""

from riskflow.plans.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    PRODUCTION,
    parse_decimal_sql,
    production_version_at_sql,
    score_rows_sql,
    to_utc_sql,
)
from riskflow.schemas import FEATURES

# DuckDB accepts NaN, Infinity and trailing commas, which strict JSON forbids outside strings.
_IS_STRICT_JSON = r"""json_valid(body) AND NOT regexp_matches(
    regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
)"""

_PARSED_REQUEST_CTES = f"""
WITH documents AS MATERIALIZED (
    SELECT DISTINCT request_no, received_at, endpoint, CASE WHEN {_IS_STRICT_JSON} THEN body END AS body
    FROM api_requests
),
requests AS MATERIALIZED (
    SELECT request_no, received_at, endpoint, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN endpoint = 'single' THEN [CAST(body AS JSON)]
        ELSE coalesce(json_extract(
            (SELECT arg_max(value, id) FROM json_each(body) WHERE key = 'instances'), '$[*]'
        ), [])
    END AS instances
    FROM documents
),
instances AS MATERIALIZED (
    SELECT request_no, CAST(unnest(range(len(instances))) AS INTEGER) AS instance_no,
           unnest(instances) AS instance
    FROM requests
),
given AS (
    SELECT request_no, instance_no, key AS feature, type, CASE
        WHEN type = 'BOOLEAN' THEN CAST(CAST(value AS BOOLEAN) AS DOUBLE)
        ELSE {parse_decimal_sql("(value ->> '$')")}
    END AS number
    FROM instances, json_each(instance)
    QUALIFY id = max(id) OVER (PARTITION BY request_no, instance_no, key)
),
fields AS MATERIALIZED (
    SELECT request_no, instance_no, feature, type, IF(isfinite(number), number, NULL) AS value
    FROM (SELECT request_no, instance_no, unnest({FEATURE_NAMES}) AS feature FROM instances)
    LEFT JOIN given USING (request_no, instance_no, feature)
),
inputs AS MATERIALIZED (
    SELECT request_no, instance_no,
           {", ".join(f"max(value) FILTER (feature = '{f}') AS {f}" for f in FEATURES)},
           coalesce(list(feature) FILTER (value IS NULL), []) AS lacking
    FROM fields
    GROUP BY request_no, instance_no
)
"""


def _predictions_sql(version_expr: str) -> str:
    """Build SQL that scores the instances of each request that is valid for its model version."""
    return score_rows_sql(f"""(
        SELECT inputs.*, received_at, endpoint, model_version
        FROM (SELECT *, {version_expr} AS model_version FROM requests)
        JOIN model_versions USING (model_version) JOIN inputs USING (request_no)
        QUALIFY NOT bool_or(list_has_any(lacking, feature_names)) OVER (PARTITION BY request_no)
    )""")


_PRODUCTION_PREDICTIONS = _predictions_sql(f"(SELECT model_version FROM {PRODUCTION})")

TYPED_INSTANCES = f"""{_PARSED_REQUEST_CTES}
SELECT request_no, instance_no, endpoint, {FEATURE_COLUMNS}, len(lacking) = 0 AS is_valid
FROM inputs JOIN requests USING (request_no)
"""

FIELD_ERRORS = f"""{_PARSED_REQUEST_CTES}
SELECT request_no, instance_no, feature,
       CASE WHEN type IS NULL THEN 'missing' WHEN type = 'NULL' THEN 'null_value'
            ELSE 'not_a_number' END AS reason
FROM fields
WHERE value IS NULL
"""

REQUEST_STATUSES = f"""{_PARSED_REQUEST_CTES}
SELECT request_no, endpoint,
       CASE WHEN instances IS NULL THEN 'malformed' WHEN len(instances) = 0 THEN 'no_instances'
            WHEN bad_count > 0 THEN 'invalid' ELSE 'accepted' END AS status,
       CAST(coalesce(len(instances), 0) AS INTEGER) AS n_instances,
       CAST(coalesce(bad_count, 0) AS INTEGER) AS n_invalid, first_bad_instance
FROM requests LEFT JOIN (
    SELECT request_no, count(*) AS bad_count, min(instance_no) AS first_bad_instance
    FROM inputs WHERE len(lacking) > 0 GROUP BY request_no
) USING (request_no)
"""

DAILY_STATUS_COUNTS = f"""
SELECT request_date, endpoint, status, count(*) AS requests,
       CAST(sum(n_instances) AS BIGINT) AS instances
FROM ({REQUEST_STATUSES}) JOIN (
    SELECT DISTINCT request_no, CAST({to_utc_sql("received_at")} AS DATE) AS request_date FROM api_requests
) USING (request_no)
GROUP BY request_date, endpoint, status
"""

SINGLE_PREDICTIONS = f"""{_PARSED_REQUEST_CTES}
SELECT request_no, production.model_version,
       CASE WHEN instances IS NULL THEN 'malformed' WHEN score IS NULL THEN 'invalid'
            ELSE 'accepted' END AS status,
       CASE WHEN status = 'invalid'
            THEN array_to_string([name FOR name IN feature_names IF name IN lacking], ',')
       END AS bad_features,
       score AS probability
FROM requests JOIN {PRODUCTION} production ON endpoint = 'single'
LEFT JOIN inputs USING (request_no)
LEFT JOIN (SELECT request_no, score FROM {_PRODUCTION_PREDICTIONS}) USING (request_no)
"""

ALL_PREDICTIONS = f"""{_PARSED_REQUEST_CTES}
SELECT request_no, instance_no, md5(request_no || '@' || epoch_us(received_at)) AS request_id,
       endpoint, model_version, score AS probability
FROM {_PRODUCTION_PREDICTIONS}
"""

BATCH_PREDICTIONS = (
    f"SELECT * EXCLUDE (endpoint) FROM ({ALL_PREDICTIONS}) WHERE endpoint = 'batch'"
)

POINT_IN_TIME_PREDICTIONS = f"""{_PARSED_REQUEST_CTES}
SELECT request_no, instance_no, model_version, score AS probability
FROM {_predictions_sql(production_version_at_sql(to_utc_sql("received_at")))}
"""
