"""Subqueries shared by the DuckDB reference SQL.

Each definition is implemented as directly as possible, without regard for scalability, to provide
an independent check on the Spark operators.
"""

from riskflow.schemas import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_NAMES = str(list(FEATURES))
FEATURE_NUMBERS = f"""(
    SELECT unnest({FEATURE_NAMES}) AS feature,
           CAST(unnest(generate_series(1, {len(FEATURES)})) AS INTEGER) AS feature_no
)"""

ALIASES = """(
    SELECT alias_name, model_version, changed_at AS since_time
    FROM alias_events
    QUALIFY event_seq = max(event_seq) OVER (PARTITION BY alias_name) AND model_version IS NOT NULL
)"""
VERSIONS = "(SELECT v.*, training_cutoff FROM model_versions v JOIN training_runs USING (run_id))"
PRODUCTION = f"""(
    SELECT v.* FROM {VERSIONS} v JOIN {ALIASES} USING (model_version)
    WHERE alias_name = 'production'
)"""
PRODUCTION_CUTOFF = f"(SELECT training_cutoff FROM {PRODUCTION})"

MONTHLY_CUTOFFS = """(
    SELECT CAST(month AS DATE) AS training_cutoff
    FROM generate_series(DATE '2025-05-01', DATE '2026-04-01', INTERVAL 1 MONTH) months(month)
)"""


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def parse_decimal_sql(string_expr: str) -> str:
    """Build SQL that parses a decimal string as a double, returning null if it is invalid."""
    pattern = (
        r"^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$"
    )
    return f"TRY_CAST(regexp_extract({string_expr}, '{pattern}', 1) AS DOUBLE)"


def production_version_at_sql(utc_timestamp_expr: str) -> str:
    """Build SQL that looks up the production version as of a UTC timestamp."""
    return f"""(
        SELECT arg_max_null(change.model_version, event_seq) FROM alias_events change
        WHERE alias_name = 'production' AND {to_utc_sql("changed_at")} <= {utc_timestamp_expr}
    )"""


def holdout_split_sql(
    cutoffs_sql: str = "(SELECT DATE '2026-04-01' AS training_cutoff)",
) -> str:
    """Build SQL for the rows before each ``training_cutoff``; ``is_test`` flags the latest 10%."""
    return f"""(
        SELECT *, row_number() OVER (run ORDER BY loan_date DESC, row_id DESC)
                  <= count(*) OVER run // 10 AS is_test
        FROM (SELECT DISTINCT training_cutoff FROM {cutoffs_sql})
        JOIN training_rows ON loan_date < training_cutoff
        WINDOW run AS (PARTITION BY training_cutoff)
    )"""


def score_metrics_sql(source_sql: str, group_keys: str) -> str:
    """Build SQL that computes the row count, mean score and average precision per group.

    ``source_sql`` must provide ``score`` and ``label`` columns.
    """
    return f"""(
        SELECT {group_keys}, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS positives,
               avg(score) AS mean_score,
               coalesce(avg(reached ORDER BY score) FILTER (label = 1), 0) AS average_precision
        FROM (
            SELECT *, avg(label) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS reached
            FROM {source_sql}
        )
        GROUP BY {group_keys}
    )"""


def score_rows_sql(source_sql: str) -> str:
    """Build SQL that adds ``leaves`` (one leaf value per tree) and ``score`` to each row.

    ``source_sql`` must provide ``model_version`` and the ten feature columns.
    """
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER () AS input_no FROM {source_sql}
        ),
        steps AS MATERIALIZED (
            SELECT model_version, node.*, list_position({FEATURE_NAMES}, node.feature) AS place,
                   coalesce(scaler[list_position(feature_names, node.feature)].mean, 0) AS mean,
                   coalesce(scaler[list_position(feature_names, node.feature)].scale, 1) AS scale
            FROM (SELECT *, unnest(nodes) AS node FROM model_versions)
        ),
        walk AS (
            SELECT input_no, CAST([{FEATURE_COLUMNS}] AS DOUBLE[]) AS inputs,
                   model_version, tree_no, node_no
            FROM numbered JOIN steps USING (model_version)
            WHERE node_no = 0
            UNION ALL
            SELECT input_no, inputs, model_version, tree_no,
                   IF((inputs[place] - mean) / scale < threshold, yes_node, no_node)
            FROM walk JOIN steps USING (model_version, tree_no, node_no)
            WHERE feature IS NOT NULL
        ),
        reached AS (
            SELECT input_no, list(leaf_value ORDER BY tree_no) AS leaves
            FROM walk JOIN steps USING (model_version, tree_no, node_no)
            WHERE feature IS NULL
            GROUP BY input_no
        )
        SELECT *, 1 / (1 + exp(-list_sum(leaves))) AS score
        FROM numbered JOIN reached USING (input_no)
    )"""
