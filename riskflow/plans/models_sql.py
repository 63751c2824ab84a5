"""DuckDB reference SQL for the queries in ``models``."""

from riskflow.plans.shared_sql import (
    ALIASES,
    PRODUCTION,
    PRODUCTION_CUTOFF,
    VERSIONS,
    score_metrics_sql,
    score_rows_sql,
    holdout_split_sql,
)

CURRENT_ALIASES = f"""
SELECT alias_name, model_version, since_time, run_id, training_cutoff
FROM {ALIASES} JOIN {VERSIONS} USING (model_version)
"""

PRODUCTION_MODEL = f"""
SELECT model_version, run_id, created_at, training_cutoff,
       array_to_string(feature_names, ',') AS feature_list, scaler IS NOT NULL AS has_scaler
FROM {PRODUCTION}
"""

ALIASES_AFTER_PROMOTION = f"""
WITH newest AS (
    SELECT arg_max(model_version, CAST(model_version AS HUGEINT)) AS version FROM model_versions
),
moved AS (
    SELECT 'production' AS alias_name, version AS model_version FROM newest
    UNION ALL
    SELECT 'deprecated', model_version FROM {PRODUCTION} JOIN newest ON model_version <> version
)
SELECT * FROM moved
UNION ALL
SELECT alias_name, model_version FROM {ALIASES} ANTI JOIN moved USING (alias_name)
"""

_PRODUCTION_SCORES = score_rows_sql(
    f"(SELECT *, (SELECT model_version FROM {PRODUCTION}) AS model_version FROM training_rows)"
)

TRAINING_ROW_SCORES = f"""
SELECT row_id, model_version, score AS probability FROM {_PRODUCTION_SCORES}
"""

METRICS_BY_TREE_COUNT = f"""
WITH staged AS (
    SELECT CAST(n_trees AS INTEGER) AS n_trees, label,
           1 / (1 + exp(-list_sum(leaves[1:n_trees]))) AS score
    FROM (
        SELECT label, leaves, unnest(generate_series(1, len(leaves))) AS n_trees
        FROM {_PRODUCTION_SCORES}
        WHERE loan_date >= {PRODUCTION_CUTOFF}
    )
),
losses AS (
    SELECT n_trees, avg(-ln(IF(label = 1, score, 1 - score))) AS log_loss
    FROM staged GROUP BY n_trees
)
SELECT n_trees, log_loss, average_precision
FROM losses JOIN {score_metrics_sql("staged", "n_trees")} USING (n_trees)
"""

CALIBRATION_BANDS = f"""
SELECT least(floor(score * 20), 19) / 20 AS band_start, count(*) AS row_count,
       count(*) FILTER (label = 1) AS positives, avg(score) AS mean_probability,
       avg(label) AS label_rate
FROM {_PRODUCTION_SCORES}
WHERE loan_date >= {PRODUCTION_CUTOFF}
GROUP BY band_start
"""

_OUT_OF_TIME_ROWS = f"""(
    SELECT training_rows.*, model_version,
           CAST(date_trunc('month', loan_date) AS DATE) AS loan_month
    FROM training_rows JOIN {VERSIONS} ON training_cutoff <= loan_date
)"""

METRICS_BY_MONTH = f"""
SELECT model_version, loan_month, row_count, positives, mean_score AS mean_probability,
       average_precision
FROM {score_metrics_sql(score_rows_sql(_OUT_OF_TIME_ROWS), "model_version, loan_month")}
"""

_ALIASED_HOLDOUT = f"(SELECT * FROM {holdout_split_sql()} JOIN {ALIASES} ON is_test)"

METRICS_BY_ALIAS = f"""
SELECT alias_name, model_version, row_count AS test_size, mean_score AS mean_probability,
       average_precision,
       average_precision > max(average_precision) FILTER (alias_name = 'production') OVER ()
           AS beats_production
FROM {score_metrics_sql(score_rows_sql(_ALIASED_HOLDOUT), "alias_name, model_version")}
"""

_ALL_HOLDOUTS = f"""(
    SELECT split.*, model_version FROM {holdout_split_sql(VERSIONS)} split JOIN model_versions ON is_test
)"""

REPLAYED_PROMOTIONS = f"""
WITH RECURSIVE measures AS MATERIALIZED (
    SELECT * FROM {score_metrics_sql(score_rows_sql(_ALL_HOLDOUTS), "training_cutoff, model_version")}
),
queue AS MATERIALIZED (
    SELECT model_version, training_cutoff,
           row_number() OVER (ORDER BY CAST(model_version AS HUGEINT)) AS turn
    FROM {VERSIONS}
),
standings AS (
    SELECT 1 AS turn, CAST(NULL AS VARCHAR) AS champion_version
    UNION ALL
    SELECT turn + 1, IF(ours.average_precision > coalesce(theirs.average_precision, -1),
                        queue.model_version, champion_version)
    FROM standings JOIN queue USING (turn)
    LEFT JOIN measures ours USING (training_cutoff, model_version)
    LEFT JOIN measures theirs
        ON theirs.training_cutoff = queue.training_cutoff
        AND theirs.model_version = champion_version
)
SELECT queue.model_version, coalesce(ours.row_count, 0) AS test_size, ours.average_precision,
       champion_version, theirs.average_precision AS champion_precision,
       coalesce(ours.average_precision > coalesce(champion_precision, -1), false) AS promoted
FROM standings JOIN queue USING (turn)
LEFT JOIN measures ours USING (training_cutoff, model_version)
LEFT JOIN measures theirs
    ON theirs.training_cutoff = queue.training_cutoff AND theirs.model_version = champion_version
"""
