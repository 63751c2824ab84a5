"""Clean raw applications into training rows and audit the data that is dropped."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from riskflow.functions.cells import (
    parse_numeric_cell,
    education_days,
    normalize_education_level,
    fits_int32,
    is_finite,
    is_missing,
)
from riskflow.operators.checks import require_columns
from riskflow.operators.ordering import with_ordinal
from riskflow.schemas import FEATURES, NUMERIC_COLUMNS
from riskflow.workspace import create_local_dataframe

# Ages above about thirty years are lowered by ten years (both in days).
AGE_SHIFT_THRESHOLD = 11000
AGE_SHIFT = 3650

# The raw files have no dates, so rows get synthetic dates at a fixed number of rows per day.
FIRST_LOAN_DATE = date(2023, 5, 1)
ROWS_PER_DAY = 179

CANDIDATE_KEY = ("source_file", "line_no", "label_line_no")
APPLICATION_INPUT_COLUMNS = (*NUMERIC_COLUMNS, "client_income_type", "client_education")
VALIDATED_COLUMNS = (*APPLICATION_INPUT_COLUMNS, "defaulted")


def union_application_files(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test applications by column name, adding ``source_file``."""
    return train.withColumn("source_file", lit("train")).unionByName(
        test.withColumn("source_file", lit("test")), allowMissingColumns=True
    )


def label_and_union(train: DataFrame, test: DataFrame, labels: DataFrame) -> DataFrame:
    """Build training candidates by joining test rows to labels and unioning with the train rows.

    A test row appears once per matching label row. Both sides of the join grow with the data, so
    it is a shuffle join. Nothing downstream relies on its partitioning, so adaptive query
    execution can split partitions with a skewed join key.
    """
    require_columns(train, ["line_no", "id", *VALIDATED_COLUMNS], "the train file")
    require_columns(
        test, ["line_no", "id", *APPLICATION_INPUT_COLUMNS], "the test file"
    )
    require_columns(labels, ["line_no", "id", "defaulted"], "the label file")
    label_rows = labels.select("id", col("line_no").alias("label_line_no"), "defaulted")
    candidates = union_application_files(
        train.withColumn("label_line_no", col("line_no")),
        test.select("line_no", "id", *APPLICATION_INPUT_COLUMNS).join(label_rows, "id"),
    )
    return candidates.select(*CANDIDATE_KEY, "id", *VALIDATED_COLUMNS)


def coerce_numbers(applications: DataFrame) -> DataFrame:
    """Cast the numeric columns to double; unparseable values become null."""
    return applications.withColumns(
        {name: parse_numeric_cell(col(name)) for name in NUMERIC_COLUMNS}
    )


def validate_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``clean`` (the parsed numeric values) and ``fault`` (the first validation failure).

    ``fault`` is a struct of ``column_name`` and ``reason``, and is null for valid rows.
    """
    numeric_cols = [
        _parse_numeric_column(name).alias(name)
        for name in (*NUMERIC_COLUMNS, "education_days")
    ]
    label = parse_numeric_cell(col("defaulted")).alias("label")
    parsed = candidates.withColumn("clean", struct(*numeric_cols, label))
    age = _adjust_age(col("clean.age_days"))
    age_adjusted = parsed.withColumn("clean", col("clean").withField("age_days", age))
    return age_adjusted.withColumn(
        "fault", coalesce(*map(_get_rejection_reason, VALIDATED_COLUMNS))
    )


def derive_features(applications: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``line_no``, ``id`` and the requested features, derived as they are for training.

    Features that cannot be derived are set to null and listed in ``bad_features``. Other columns
    are ignored.
    """

    def to_int_feature(name: str) -> Column:
        value = _adjust_age(col(name)) if name == "age_days" else col(name)
        return when(fits_int32(value), value).cast("int")

    source_cols = [
        "client_education" if name == "education_days" else name for name in features
    ]
    require_columns(
        applications, ["line_no", "id", *source_cols], "the application file"
    )
    bad_features = concat_ws(",", *[when(isnull(name), name) for name in features])
    return (
        applications.select(
            "line_no",
            "id",
            *[_parse_numeric_column(name).alias(name) for name in features],
        )
        .withColumns({name: to_int_feature(name) for name in features})
        .withColumn("bad_features", nullif(bad_features, lit("")))
    )


def select_cleaned_columns(validated: DataFrame) -> DataFrame:
    """Drop raw columns, keeping integer features and label for valid rows and ``fault`` otherwise."""
    int_cols = [
        expr(f"CAST(IF(fault IS NULL, clean.{name}, NULL) AS int) AS {name}")
        for name in (*FEATURES, "label")
    ]
    return validated.select(*CANDIDATE_KEY, "id", *int_cols, "fault")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid candidates with their raw values, ``column_name`` and ``reason``."""
    # Use a generator instead of a filter: predicate pushdown would evaluate the validation twice.
    failure_cols = inline(array_compact(array("fault")))
    return validated.select(*CANDIDATE_KEY, "id", failure_cols, *VALIDATED_COLUMNS)


def assign_row_ids_and_dates(
    valid_rows: DataFrame,
    row_count: int | None = None,
    first_date: date = FIRST_LOAN_DATE,
    rows_per_day: int = ROWS_PER_DAY,
) -> DataFrame:
    """Assign each valid row a ``row_id`` in file order (train file first) and a ``loan_date``."""
    with_source_flag = valid_rows.withColumn(
        "from_test_file", col("source_file") == "test"
    )
    order_by = ["from_test_file", "line_no", "label_line_no"]
    day_offset = expr(f"CAST(row_id DIV {rows_per_day} AS int)")
    return with_ordinal(with_source_flag, "row_id", order_by, row_count).select(
        "row_id",
        "id",
        *FEATURES,
        "label",
        date_add(lit(first_date), day_offset).alias("loan_date"),
    )


def find_label_join_anomalies(
    train: DataFrame, test: DataFrame, labels: DataFrame
) -> DataFrame:
    """Find IDs that the label join and union would drop or duplicate, without running the join."""
    source = col("source_file")
    label = parse_numeric_cell(col("defaulted"))
    id_occurrences = union_application_files(
        train.select("id"), test.select("id")
    ).unionByName(
        labels.select("id", lit("label").alias("source_file"), label.alias("label")),
        allowMissingColumns=True,
    )
    counts = id_occurrences.groupBy("id").agg(
        *[
            count_if(source == name).alias(f"{name}_rows")
            for name in ("train", "test", "label")
        ],
        expr("count_if(label = 0) > 0 AND count_if(label = 1) > 0").alias(
            "conflicting"
        ),
    )
    only_in_train = expr("train_rows = 1 AND test_rows = 0 AND label_rows = 0")
    labelled_once = expr("train_rows = 0 AND test_rows = 1 AND label_rows = 1")
    return counts.filter(~(only_in_train | labelled_once)).selectExpr(
        "id",
        "train_rows",
        "test_rows",
        "label_rows",
        "train_rows + test_rows * label_rows AS combined_rows",
        "conflicting",
    )


def profile_numeric_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    """Profile each numeric column per source file.

    Counts missing, finite, infinite and unparseable values, and computes the min, max and mean of
    the finite ones.
    """
    keys = ["source_file", "column_name"]
    unpivoted = (
        union_application_files(train, test)
        .unpivot("source_file", list(NUMERIC_COLUMNS), "column_name", "cell")
        .withColumns(
            {"missing": is_missing("cell"), "number": parse_numeric_cell(col("cell"))}
        )
    )
    value, missing = col("number"), col("missing")
    finite_value = when(is_finite(value), value)
    profile = unpivoted.groupBy(*keys).agg(
        count_if(missing).alias("n_missing"),
        count(finite_value).alias("n_finite"),
        count_if(~is_finite(value)).alias("n_infinite"),
        count_if(value.isNull() & ~missing).alias("n_junk"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
    )
    source_files = [{"source_file": "train"}, {"source_file": "test"}]
    all_keys = create_local_dataframe(
        train.sparkSession, source_files, "source_file string"
    ).withColumn("column_name", explode(lit(list(NUMERIC_COLUMNS))))
    return all_keys.join(profile, keys, "left").fillna(
        0, ["n_missing", "n_finite", "n_infinite", "n_junk"]
    )


def count_education_spellings(applications: DataFrame) -> DataFrame:
    """Count rows per raw education value, with its normalized level and duration in days."""
    level = normalize_education_level(col("client_education"))
    return (
        applications.filter(~is_missing("client_education"))
        .groupBy("client_education")
        .agg(
            level.alias("level_name"),
            education_days(level).alias("education_days"),
            count("*").alias("row_count"),
        )
    )


def _parse_numeric_column(name: str) -> Column:
    """Parse a raw numeric column, or derive ``education_days`` from ``client_education``."""
    if name == "education_days":
        return education_days(normalize_education_level(col("client_education")))
    return parse_numeric_cell(col(name))


def _adjust_age(age: Column) -> Column:
    return when(age > AGE_SHIFT_THRESHOLD, age - AGE_SHIFT).otherwise(age)


def _get_rejection_reason(name: str) -> Column:
    """Return ``column_name`` and ``reason`` for a column's first failed check, or null if valid."""
    checks = [(is_missing(name), "missing")]
    if name in NUMERIC_COLUMNS:
        checks.append((isnull(f"clean.{name}"), "not_numeric"))
    if name in FEATURES:
        checks.append((~fits_int32(col(f"clean.{name}")), "out_of_range"))
    if name == "client_education":
        checks.append((isnull("clean.education_days"), "unknown_level"))
    if name == "defaulted":
        checks.append(
            (expr("clean.label IS NULL OR clean.label NOT IN (0, 1)"), "bad_label")
        )
    return coalesce(
        *[
            when(failed, expr(f"struct('{name}' AS column_name, '{reason}' AS reason)"))
            for failed, reason in checks
        ]
    )
