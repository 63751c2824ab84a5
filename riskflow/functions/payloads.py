"""Parse request bodies and logged features with Spark's built-in JSON parser.

Most bodies contain plain numbers and are parsed once, directly into doubles. The rest fall back to
string parsing, which cannot distinguish ``true`` from ``"true"``, or an object from a string that
contains one. To tell them apart, a space is inserted after every quote character before parsing.
This does not affect JSON validity, but gives every string and key a leading space, which numbers,
booleans and objects never have. Numeric strings still convert, since padding is allowed.

The parser rejects documents nested over 1,000 levels deep or with a number of over 1,000 digits.
Such request bodies are treated as malformed, and such log rows yield no feature values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    replace,
    substr,
    transform,
    when,
)

from riskflow.functions.cells import parse_decimal, is_finite
from riskflow.schemas import FEATURES, build_columns_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_INSTANCES_KEY = " instances"


def parse_instance_values(
    body: Column, endpoint: Column, feature_names: Sequence[str] = FEATURES
) -> Column:
    """Parse each request instance into an array in feature order, with null for invalid values.

    Returns null unless the body is exactly one JSON object, and an empty array for a batch with
    no instances.
    """
    features_ddl = build_columns_ddl(_to_padded_keys(feature_names), "double")

    def extract_numeric_instances(request: Column) -> Column:
        batch_values = transform(
            request[_INSTANCES_KEY],
            lambda instance: _select_in_feature_order(instance, feature_names),
        )
        single_values = when(
            endpoint == "single",
            array(_select_in_feature_order(request, feature_names)),
        )
        return transform(
            coalesce(single_values, batch_values, array()), _nullify_non_finite
        )

    parsed_body = _parse_body(
        body, f"{features_ddl}, `{_INSTANCES_KEY}` array<struct<{features_ddl}>>"
    )
    raw_features = extract_raw_features(
        extract_raw_instances(body, endpoint), feature_names
    )
    return coalesce(
        apply_if_not_null(parsed_body, extract_numeric_instances),
        transform(raw_features, _parse_finite_values),
    )


def extract_raw_instances(body: Column, endpoint: Column) -> Column:
    """Like ``parse_instance_values``, but return each instance as text for the extractors below."""

    def extract_instances(request: Column) -> Column:
        instances_json = request[_INSTANCES_KEY]
        return (
            when(
                endpoint == "single",
                array(btrim(_add_space_after_quotes(body), lit(" \t\r\n"))),
            )
            .when(
                instances_json.startswith("["),
                from_json(instances_json, "array<string>"),
            )
            .otherwise(array())
        )

    return apply_if_not_null(
        _parse_body(body, f"`{_INSTANCES_KEY}` string"), extract_instances
    )


def extract_raw_features(
    instances: Column, feature_names: Sequence[str] = FEATURES
) -> Column:
    """Extract each instance's feature values as strings, in feature order.

    Duplicate keys resolve to the last value. Missing keys and JSON nulls both return null.
    """
    schema = build_columns_ddl(_to_padded_keys(feature_names), "string")
    parsed_instances = transform(
        instances, lambda text: from_json(_json_object_or_null(text), schema)
    )
    return transform(
        parsed_instances,
        lambda instance: _select_in_feature_order(instance, feature_names),
    )


def extract_instance_keys(instance: Column) -> Column:
    """Return an instance's keys, or an empty array if it is not a JSON object."""
    keys = coalesce(json_object_keys(_json_object_or_null(instance)), array())
    return transform(keys, lambda key: substr(key, lit(2)))


def parse_logged_features(
    features_json: Column | str, feature_names: Sequence[str] = FEATURES
) -> Column:
    """Parse the given top-level JSON keys into a struct of doubles. Non-numbers become null."""
    return from_json(
        features_json, build_columns_ddl(feature_names, "double"), _STRICT_JSON_OPTIONS
    )


def apply_if_not_null(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, or null for null input, evaluating ``value`` only once."""
    return transform(array(value), lambda x: when(x.isNotNull(), func(x)))[0]


def _parse_body(body: Column, fields_ddl: str) -> Column:
    """Parse the body as a struct, or null unless it is exactly one object matching the schema."""
    # Spark stops parsing after the first value, so append a sentinel that is reached only if the
    # body has no trailing content. A body cannot forge it because its key has no leading space.
    wrapped = concat(
        lit('{"parts":['), _add_space_after_quotes(body), lit(',{"last":true}]}')
    )
    schema = f"parts array<struct<{fields_ddl}, last boolean>>, unreadable string"

    def unwrap_body(envelope: Column) -> Column:
        is_valid = envelope["unreadable"].isNull() & get(envelope["parts"], 1)["last"]
        return when(is_valid, get(envelope["parts"], 0))

    return apply_if_not_null(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_body
    )


def _add_space_after_quotes(body: Column) -> Column:
    return replace(body, lit('"'), lit('" '))


def _to_padded_keys(feature_names: Sequence[str]) -> list[str]:
    return [f" {name}" for name in feature_names]


def _select_in_feature_order(instance: Column, feature_names: Sequence[str]) -> Column:
    return array(*[instance[key] for key in _to_padded_keys(feature_names)])


def _parse_finite_values(texts: Column) -> Column:
    def parse_value(text: Column) -> Column:
        boolean_value = when(text == "true", 1.0).when(text == "false", 0.0)
        return boolean_value.otherwise(parse_decimal(text))

    return _nullify_non_finite(transform(texts, parse_value))


def _nullify_non_finite(numbers: Column) -> Column:
    return transform(numbers, lambda number: when(is_finite(number), number))


def _json_object_or_null(text: Column) -> Column:
    return when(text.startswith("{"), text)
