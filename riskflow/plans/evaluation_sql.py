"""DuckDB reference SQL for the queries in ``evaluation``."""

from riskflow.plans.shared_sql import score_metrics_sql

_CHAMPION_SCORES = """(
    SELECT run_id, label, champion_score AS score FROM holdout_scores
    WHERE champion_score IS NOT NULL
)"""

PRECISION_BY_RUN = f"""
SELECT run_id, challenger.row_count, challenger.positives, challenger.average_precision,
       champion.average_precision AS champion_precision
FROM {score_metrics_sql("holdout_scores", "run_id")} challenger
LEFT JOIN {score_metrics_sql(_CHAMPION_SCORES, "run_id")} champion USING (run_id)
"""

PRECISION_RECALL_STEPS = """
SELECT DISTINCT run_id, dense_rank() OVER downwards AS step_no, score AS threshold,
       count(*) OVER downwards AS flagged,
       CAST(sum(label) OVER downwards AS BIGINT) AS true_positives,
       true_positives / flagged AS precision_at,
       true_positives / nullif(sum(label) OVER (PARTITION BY run_id), 0) AS recall_at
FROM holdout_scores
WINDOW downwards AS (PARTITION BY run_id ORDER BY score DESC)
"""

PROMOTION_DECISIONS = f"""
SELECT run_id, training_cutoff, coalesce(row_count, 0) AS test_size,
       positives / row_count AS test_ratio, average_precision, champion_precision,
       round(CAST(average_precision AS DECIMAL(15, 14)), 4) || ' vs '
           || round(CAST(champion_precision AS DECIMAL(15, 14)), 4) AS comparison,
       CASE WHEN run_state = 'FAILED' OR test_size = 0 THEN 'failed'
            WHEN champion_precision >= average_precision THEN 'not_promoted_to_production'
            ELSE 'promoted_to_production' END AS status
FROM training_runs LEFT JOIN ({PRECISION_BY_RUN}) USING (run_id)
"""
