"""DuckDB reference SQL for the queries in ``drift``."""

from riskflow.plans.datasets_sql import DRIFT_BATCH
from riskflow.plans.logs_sql import LOGGED_FEATURES
from riskflow.plans.shared_sql import (
    FEATURE_COLUMNS,
    MONTHLY_CUTOFFS,
    PRODUCTION,
    VERSIONS,
    production_version_at_sql,
    score_rows_sql,
    to_utc_sql,
)

_LOG = f"(SELECT *, CAST({to_utc_sql('logged_at')} AS DATE) AS log_date FROM ({LOGGED_FEATURES}))"
_REFERENCE_JOIN = "training_rows ON loan_date <= cutoff"
_FEATURE_STATUS = """
    CASE WHEN n_recent < 1000 THEN 'insufficient' WHEN psi > 0.05 THEN 'drift' ELSE 'stable' END
"""


def _build_drift_ctes(
    cases_sql: str,
    recent: str,
    reference: str = _REFERENCE_JOIN,
    columns: str = FEATURE_COLUMNS,
) -> str:
    """Build a ``WITH`` clause defining ``edges``, ``histograms``, ``stability`` and ``verdicts``.

    ``cases_sql`` selects the ``case_key`` and ``cutoff`` of each comparison. ``recent`` and
    ``reference`` are ``<table> ON <condition>`` fragments that join each dataset to those cases.
    """
    feature_names = columns.split(", ")
    feature_expr = f"unnest({feature_names}) AS feature"
    unpivot_exprs = (
        f"{feature_expr}, CAST(unnest(CAST([{columns}] AS FLOAT[])) AS DOUBLE) AS value"
    )
    in_bin = (
        "value >= low_edge AND (value < high_edge OR bin_no = 9 AND value = high_edge)"
    )
    return f"""
    WITH cases AS MATERIALIZED ({cases_sql}),
    expected AS MATERIALIZED (
        SELECT cutoff, {unpivot_exprs} FROM (SELECT DISTINCT cutoff FROM cases) JOIN {reference}
    ),
    actual AS MATERIALIZED (SELECT case_key, cutoff, {unpivot_exprs} FROM cases JOIN {recent}),
    edges AS MATERIALIZED (
        SELECT cutoff, feature, CAST(edge_no AS INTEGER) AS edge_no, len(sorted) AS n_reference,
               (n_reference - 1) * edge_no AS tenths, sorted[tenths // 10 + 1] AS below,
               below + (sorted[(tenths + 9) // 10 + 1] - below) * (tenths % 10) / 10 AS edge
        FROM (
            SELECT cutoff, feature, list(value ORDER BY value) AS sorted,
                   unnest(range(11)) AS edge_no
            FROM expected GROUP BY cutoff, feature
        )
    ),
    bins AS MATERIALIZED (
        SELECT cutoff, feature, n_reference, edge_no AS bin_no, edge AS low_edge,
               lead(edge) OVER (PARTITION BY cutoff, feature ORDER BY edge_no) AS high_edge
        FROM edges QUALIFY high_edge IS NOT NULL
    ),
    histograms AS (
        SELECT * REPLACE (coalesce(recent_count, 0) AS recent_count)
        FROM cases JOIN (
            SELECT bins.*, count(*) FILTER ({in_bin}) AS reference_count
            FROM bins JOIN expected USING (cutoff, feature) GROUP BY ALL
        ) USING (cutoff)
        LEFT JOIN (
            SELECT case_key, feature, bin_no, count(*) FILTER ({in_bin}) AS recent_count
            FROM bins JOIN actual USING (cutoff, feature) GROUP BY ALL
        ) USING (case_key, feature, bin_no)
    ),
    shares AS (
        SELECT case_key, feature, n_reference,
               (reference_count + 1e-6) / sum(reference_count + 1e-6) OVER histogram AS e,
               (recent_count + 1e-6) / sum(recent_count + 1e-6) OVER histogram AS a,
               sum(recent_count) OVER histogram AS n_binned
        FROM histograms
        WINDOW histogram AS (PARTITION BY case_key, feature)
    ),
    stability AS (
        SELECT case_key, cutoff, feature, list_position({feature_names}, feature) AS feature_no,
               coalesce(n_reference, 0) AS n_reference, coalesce(n_recent, 0) AS n_recent,
               n_present, n_binned, coalesce(psi, 0) AS psi
        FROM (SELECT *, {feature_expr} FROM cases)
        LEFT JOIN (
            SELECT case_key, feature, n_reference, n_binned, sum((e - a) * ln(e / a)) AS psi
            FROM shares GROUP BY ALL
        ) USING (case_key, feature)
        LEFT JOIN (
            SELECT case_key, feature, count(*) AS n_recent, count(value) AS n_present
            FROM actual GROUP BY ALL
        ) USING (case_key, feature)
    ),
    indices AS (SELECT * REPLACE (IF(n_recent > 0, psi, 0) AS psi) FROM stability),
    verdicts AS (
        SELECT case_key, cutoff, n_reference, n_recent,
               CASE WHEN n_recent < 1000 THEN 'insufficient' WHEN min(n_present) = 0 THEN 'failed'
                    WHEN max(psi) > 0.05 THEN 'drift' ELSE 'stable' END AS status,
               IF(status = 'drift', arg_min(feature, feature_no) FILTER (psi > 0.05), NULL)
                   AS first_feature,
               IF(status = 'drift', arg_min(psi, feature_no) FILTER (psi > 0.05), NULL)
                   AS first_psi,
               IF(status IN ('drift', 'stable'), max(psi), NULL) AS max_psi
        FROM indices
        GROUP BY case_key, cutoff, n_reference, n_recent
    )
    """


_PRODUCTION_CASE = (
    f"SELECT model_version AS case_key, training_cutoff AS cutoff FROM {PRODUCTION}"
)
_SINCE_CUTOFF_CTES = _build_drift_ctes(
    _PRODUCTION_CASE, f"{_LOG} ON log_date >= cutoff"
)
_DAILY_CTES = _build_drift_ctes(
    f"""SELECT DISTINCT log_date AS case_key, training_cutoff AS cutoff
        FROM {_LOG} JOIN {PRODUCTION} ON log_date >= training_cutoff""",
    f"{_LOG} ON log_date = case_key",
)
_VERSION_CTES = _build_drift_ctes(
    f"SELECT model_version AS case_key, training_cutoff AS cutoff FROM {VERSIONS}",
    f"{_LOG} ON model_version = case_key",
)
_NEXT_MONTH_CTES = _build_drift_ctes(
    f"SELECT training_cutoff AS case_key, training_cutoff AS cutoff FROM {MONTHLY_CUTOFFS}",
    "training_rows ON date_trunc('month', loan_date) = cutoff",
    reference="training_rows ON loan_date < cutoff",
)

_LOG_MONTH = f"CAST(date_trunc('month', {to_utc_sql('logged_at')}) AS DATE)"
_MONTHLY_SCORE_CTES = _build_drift_ctes(
    f"""SELECT DISTINCT {_LOG_MONTH} AS case_key, training_cutoff AS cutoff
        FROM prediction_logs JOIN {PRODUCTION} ON {to_utc_sql("logged_at")} >= training_cutoff""",
    f"prediction_logs ON {_LOG_MONTH} = case_key AND {to_utc_sql('logged_at')} >= cutoff",
    reference=f"prediction_logs ON {to_utc_sql('logged_at')} < cutoff",
    columns="probability",
)

_NIGHTLY_CHECKS = f"""(
    SELECT CAST(night AS DATE) AS case_key, {production_version_at_sql("night")} AS model_version
    FROM generate_series(DATE '2025-05-02', DATE '2026-05-01', INTERVAL 1 DAY) nights(night)
)"""
_NIGHTLY_CTES = _build_drift_ctes(
    f"""SELECT case_key, training_cutoff AS cutoff
        FROM {_NIGHTLY_CHECKS} JOIN {VERSIONS} USING (model_version)""",
    f"{_LOG} ON log_date >= cutoff AND log_date < case_key",
)

DECILE_EDGES = f"{_SINCE_CUTOFF_CTES} SELECT feature, edge_no, edge FROM edges"

HISTOGRAMS = f"""{_SINCE_CUTOFF_CTES}
SELECT feature, bin_no, low_edge, high_edge, reference_count, recent_count FROM histograms
"""

FEATURE_STABILITY = f"""{_SINCE_CUTOFF_CTES}
SELECT feature, feature_no, psi, psi > 0.05 AS drifted, n_reference, n_recent,
       IF(n_reference > 0, (n_recent - n_present) / n_recent, NULL) AS null_rate,
       (n_present - n_binned) / n_recent AS out_of_range_rate
FROM indices
"""

FEATURE_DRIFT_STATUS = f"""{_SINCE_CUTOFF_CTES}
SELECT feature, n_recent, psi, {_FEATURE_STATUS} AS status FROM indices
"""

DRIFT_STATUS = f"""{_SINCE_CUTOFF_CTES}
SELECT case_key AS model_version, cutoff AS training_cutoff, n_reference, n_recent, status,
       first_feature, first_psi AS psi,
       CASE status WHEN 'drift' THEN 1 WHEN 'failed' THEN 2 ELSE 0 END AS exit_code
FROM verdicts
"""

DAILY_STABILITY = f"""{_DAILY_CTES}
SELECT case_key AS log_date, feature, n_recent, psi, {_FEATURE_STATUS} AS status FROM indices
"""

DAILY_BIN_COUNTS = f"""{_DAILY_CTES}
SELECT case_key AS log_date, feature, bin_no, recent_count AS value_count
FROM histograms
WHERE recent_count > 0
"""

VERSION_STABILITY = f"""{_VERSION_CTES}
SELECT model_version, feature, n_reference, n_recent AS n_served, psi, {_FEATURE_STATUS} AS status
FROM indices JOIN model_versions ON model_version = case_key AND feature IN feature_names
"""

NEXT_MONTH_STABILITY = f"""{_NEXT_MONTH_CTES}
SELECT cutoff AS training_cutoff, feature, n_reference, n_recent AS n_next, psi,
       psi > 0.05 AS drifted
FROM indices
"""

MONTHLY_SCORE_STABILITY = f"""{_MONTHLY_SCORE_CTES}
SELECT case_key AS log_month, n_reference, n_recent, avg(probability) AS mean_probability, psi,
       psi > 0.05 AS drifted
FROM indices JOIN prediction_logs ON {_LOG_MONTH} = case_key AND {to_utc_sql("logged_at")} >= cutoff
GROUP BY ALL
"""

NIGHTLY_DRIFT_STATUS = f"""{_NIGHTLY_CTES}
SELECT case_key AS check_date, model_version, n_recent, status, first_feature, max_psi
FROM verdicts JOIN {_NIGHTLY_CHECKS} USING (case_key)
"""

_DRILL_SCORES = score_rows_sql(
    f"(SELECT *, (SELECT model_version FROM {PRODUCTION}) AS model_version FROM ({DRIFT_BATCH}))"
)

DRILL_STABILITY = f"""{_build_drift_ctes(_PRODUCTION_CASE, f"({DRIFT_BATCH}) ON true")}
SELECT feature, psi, n_recent, (SELECT avg(score) FROM {_DRILL_SCORES}) AS mean_probability,
       (SELECT status FROM verdicts) AS status
FROM indices
"""
