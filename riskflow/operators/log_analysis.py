"""Prediction log reports: logged fields, request traffic and served model versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    lit,
    map_entries,
    parse_json,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from riskflow.functions.dates import to_utc_date
from riskflow.functions.payloads import apply_if_not_null, parse_logged_features
from riskflow.operators.ordering import with_running_totals
from riskflow.schemas import FEATURES

# In valid JSON, a quote between a word character and a colon can only be the end of a key.
_NUMERIC_FIELD_PATTERN = r'":(?<=\w":) *+-?[0-9][0-9.eE+-]*+'
_JSON_OBJECT_TYPE = "map<string, variant>"
_TRAVERSAL_STATE_TYPE = (
    f"struct<objects array<struct<prefix string, fields {_JSON_OBJECT_TYPE}>>, "
    "paths array<string>, numeric array<string>>"
)


def with_parsed_features(
    log_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace the ``features`` JSON with one double column per feature, parsing each row once."""
    parsed_df = log_df.withColumn(
        "features", parse_logged_features("features", features)
    )
    return parsed_df.select("*", "features.*").drop("features")


def profile_logged_fields(log_df: DataFrame) -> DataFrame:
    """Compute counts and first/last seen times per ``model_version`` and dotted ``field_path``.

    Rows are flattened map-side, so only per-path counts are shuffled. A document that exceeds the
    JSON parser's limits is retried with numeric fields set to 0; a second failure fails the job.
    """
    zeroed_json = regexp_replace("features", _NUMERIC_FIELD_PATTERN, '":0')
    document = coalesce(try_parse_json("features"), parse_json(zeroed_json))
    leaves = _extract_leaf_paths(
        document, most_levels=size(split("features", r"\{")) - 1
    )
    return (
        log_df.select("model_version", "logged_at", inline(leaves))
        .groupBy("model_version", "field_path")
        .agg(
            count("*").alias("row_count"),
            count_if("is_number").alias("number_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def with_instance_numbers(log_df: DataFrame) -> DataFrame:
    """Add ``instance_no`` and ``request_size``. A null ``request_id`` is a single-row request."""
    numbered_df = with_running_totals(
        log_df,
        order_by=["log_id"],
        running={"instance_no": lit(1)},
        overall={"request_size": lit(1)},
        group_by=["request_id"],
    )
    missing_request_id = col("request_id").isNull()
    return numbered_df.withColumns(
        {
            "instance_no": when(missing_request_id, 0).otherwise(
                col("instance_no") - 1
            ),
            "request_size": when(missing_request_id, 1).otherwise(col("request_size")),
        }
    )


def summarize_daily_traffic(log_df: DataFrame) -> DataFrame:
    """Aggregate predictions, requests and scores by UTC date, model version and endpoint."""
    request_count = count_distinct("request_id") + count_if(col("request_id").isNull())
    return log_df.groupBy(
        to_utc_date("logged_at").alias("log_date"), "model_version", "endpoint"
    ).agg(
        count("*").alias("predictions"),
        request_count.alias("requests"),
        avg("probability").alias("mean_probability"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )


def count_stale_predictions(log_df: DataFrame, production_version: Column) -> DataFrame:
    """Count predictions served by a model version other than ``production_version``."""
    return (
        log_df.groupBy(
            col("model_version").alias("served_version"),
            production_version.alias("production_version"),
        )
        .agg(
            count("*").alias("predictions"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
        .filter(col("served_version") != col("production_version"))
    )


def _extract_leaf_paths(document: Column, most_levels: Column) -> Column:
    """Return a JSON object's distinct leaf paths, flagging those with at least one numeric value.

    Traverses breadth-first, one level per iteration, up to the row's depth bound ``most_levels``.
    """

    def get_fields(value: Column) -> Column:
        return try_variant_get(value, "$", _JSON_OBJECT_TYPE).alias("fields")

    def get_children(parent: Column) -> Column:
        def to_child_node(entry: Column) -> Column:
            path = concat(parent["prefix"], entry["key"])
            value = entry["value"]
            return struct(path.alias("path"), value.alias("value"), get_fields(value))

        return transform(map_entries(parent["fields"]), to_child_node)

    def to_parent_node(node: Column) -> Column:
        return struct(concat(node["path"], lit(".")), node["fields"])

    def is_number(node: Column) -> Column:
        type_name = substring_index(schema_of_variant(node["value"]), "(", 1)
        return type_name.isin("BIGINT", "DOUBLE", "DECIMAL")

    def traverse_level(state: Column, _: Column) -> Column:
        def build_next_state(nodes: Column) -> Column:
            leaves = F.filter(nodes, lambda node: node["fields"].isNull())
            return struct(
                transform(
                    F.filter(nodes, lambda node: node["fields"].isNotNull()),
                    to_parent_node,
                ),
                concat(state["paths"], leaves["path"]),
                concat(state["numeric"], F.filter(leaves, is_number)["path"]),
            ).cast(_TRAVERSAL_STATE_TYPE)

        return apply_if_not_null(
            flatten(transform(state["objects"], get_children)), build_next_state
        )

    def deduplicate_leaves(state: Column) -> Column:
        def flag_paths(paths: Column, is_numeric: bool) -> Column:
            flag = lit(is_numeric).alias("is_number")
            return transform(paths, lambda path: struct(path.alias("field_path"), flag))

        non_numeric_paths = array_except(state["paths"], state["numeric"])
        return concat(
            flag_paths(array_distinct(state["numeric"]), True),
            flag_paths(non_numeric_paths, False),
        )

    root = struct(lit(""), get_fields(document))
    initial_state = struct(array(root), array(), array()).cast(_TRAVERSAL_STATE_TYPE)
    return aggregate(
        array_repeat(lit(0), most_levels),
        initial_state,
        traverse_level,
        deduplicate_leaves,
    )
