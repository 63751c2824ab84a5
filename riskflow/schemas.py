"""Column names and explicit schemas. riskflow never uses schema inference."""

from collections.abc import Iterable

# The standard model inputs, in feature order.
FEATURES = (
    "client_income",
    "credit_amount",
    "loan_annuity",
    "age_days",
    "employed_days",
    "registration_days",
    "id_days",
    "phone_change",
    "credit_bureau",
    "education_days",
)

# Training table columns that are not model features.
NON_FEATURE_COLUMNS = ("row_id", "id", "source_row_id", "origin", "label", "loan_date")

# Raw columns that must be numeric, in validation order.
NUMERIC_COLUMNS = (
    "client_income",
    "car_owned",
    "bike_owned",
    "active_loan",
    "house_own",
    "credit_amount",
    "loan_annuity",
    "age_days",
    "employed_days",
    "registration_days",
    "id_days",
    "client_family_members",
    "phone_change",
    "credit_bureau",
)

# String columns of an application file. Order and spelling match the file header.
APPLICATION_COLUMNS = (
    "client_income",
    "car_owned",
    "bike_owned",
    "active_loan",
    "house_own",
    "child_count",
    "credit_amount",
    "loan_annuity",
    "accompany_client",
    "client_income_type",
    "client_education",
    "client_marital_status",
    "client_gender",
    "loan_contract_type",
    "client_housing_type",
    "population_region_relative",
    "age_days",
    "employed_days",
    "registration_days",
    "id_days",
    "own_house_age",
    "mobile_tag",
    "homephone_tag",
    "workphone_working",
    "client_occupation",
    "client_family_members",
    "cleint_city_rating",
    "application_process_day",
    "application_process_hour",
    "client_permanent_match_tag",
    "client_contact_work_tag",
    "type_organization",
    "score_source_1",
    "score_source_2",
    "score_source_3",
    "social_circle_default",
    "phone_change",
    "credit_bureau",
)


def get_feature_columns(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the feature columns of a training table, preserving column order."""
    return tuple(name for name in columns if name not in NON_FEATURE_COLUMNS)


def build_columns_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"`{name}` {data_type}" for name in columns)


APPLICATIONS_TEST = (
    f"line_no bigint, id bigint, {build_columns_ddl(APPLICATION_COLUMNS, 'string')}"
)
APPLICATIONS_TRAIN = f"{APPLICATIONS_TEST}, defaulted string"
APPLICATION_LABELS = "line_no bigint, id bigint, defaulted string"

TRAINING_ROWS = (
    f"row_id bigint, {build_columns_ddl(FEATURES, 'int')}, label int, loan_date date"
)

API_REQUESTS = "request_no bigint, received_at timestamp, endpoint string, body string"
PREDICTION_LOGS = (
    "log_id bigint, request_id string, logged_at timestamp, model_version string, "
    "probability double, features string, endpoint string"
)
HOLDOUT_SCORES = (
    "example_id bigint, run_id string, label int, score double, champion_score double"
)

MODEL = (
    "feature_names array<string>, "
    "scaler array<struct<mean double, scale double>>, "
    "nodes array<struct<tree_no int, node_no int, feature string, threshold double, "
    "yes_node int, no_node int, leaf_value double>>, "
    "importances string"
)
MODEL_VERSIONS = f"model_version string, run_id string, created_at timestamp, {MODEL}"
ALIAS_EVENTS = (
    "event_seq bigint, changed_at timestamp, alias_name string, model_version string"
)

# Runs recorded by other tools may have only the first five columns; the rest are read as null.
TRAINING_RUNS = (
    "run_id string, started_at timestamp, ended_at timestamp, run_state string, "
    "training_cutoff date, status string, parameters string, "
    "train_size bigint, test_size bigint, train_ratio double, test_ratio double, "
    "validation_precision double, average_precision double, "
    "champion_version string, champion_precision double, comparison string, "
    "p_value double, significant boolean, new_version string, failure string"
)

TABLES = {
    "applications_train": APPLICATIONS_TRAIN,
    "applications_test": APPLICATIONS_TEST,
    "application_labels": APPLICATION_LABELS,
    "training_rows": TRAINING_ROWS,
    "api_requests": API_REQUESTS,
    "prediction_logs": PREDICTION_LOGS,
    "holdout_scores": HOLDOUT_SCORES,
    "training_runs": TRAINING_RUNS,
    "model_versions": MODEL_VERSIONS,
    "alias_events": ALIAS_EVENTS,
}
