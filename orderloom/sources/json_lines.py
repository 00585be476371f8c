"""Parse lines of landed JSON files into bronze orders, or profile the fields they contain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    regexp_replace,
    reverse,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from orderloom.sources.text_fields import (
    STRING_SCHEMA,
    INTEGER_COLUMNS,
    with_order_columns,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'(?s)"(?:[^"\\]++|\\.)*+"'
_STRING_MAP_TYPE = MapType(StringType(), StringType())

# Spark parses decimals as doubles and fails on very long integers. This pattern captures the next such
# number outside a string literal as group 2, and the preceding text, which needs no change, as group 1.
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:{_STRING_LITERAL}|[^"0-9-]++|-?[0-9]{{1,18}}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into `is_malformed` and the twelve order columns, skipping empty lines.

    Missing fields become null, unknown fields are ignored, and duplicate keys take the last value. String
    columns store non-string values as JSON text, with numbers preserved verbatim. A line is malformed if
    it is not exactly one JSON object, or has a quantity or amount that is not a 32-bit integer literal.
    """
    parsed = _with_fields(lines.where(col("line_text") != ""), STRING_SCHEMA)
    orders = with_order_columns(
        parsed, "_fields", *map(_is_quoted_number, INTEGER_COLUMNS)
    )
    unwrapped = {
        name: _unwrap_numbers(col(name))
        for name in STRING_SCHEMA.names
        if name not in INTEGER_COLUMNS
    }
    return orders.withColumns(unwrapped).drop("_wrapper", "_wrapped")


def json_fields(lines: DataFrame) -> DataFrame:
    """Count the lines that are a single JSON object, by `file_name`, top-level `field_name` and `value_type`.

    Types are inferred from a line's outline: its text with strings emptied and digit runs replaced by 0.
    Most lines in a file share the same field names and outline, so they are aggregated before the explode.
    """
    outline = regexp_replace(
        regexp_replace("line_text", _STRING_LITERAL, '""'), "[0-9]++", "0"
    ).alias("outline")
    parsed = _with_fields(lines, _STRING_MAP_TYPE).withColumn(
        "names", map_keys("_fields")
    )
    values = map_values(from_json("outline", _STRING_MAP_TYPE, _STRICT_JSON_OPTIONS))
    outline_counts = (
        parsed.groupBy("file_name", "names", outline)
        .count()
        .withColumn("values", values)
    )
    # posexplode_outer and eqNullSafe stop Spark from inferring a filter that would parse every line twice.
    fields = outline_counts.select(
        "*", posexplode_outer("names").alias("at", "field_name")
    )
    last_index = array_size("names") - array_position(
        reverse("names"), col("field_name")
    )
    deduplicated = fields.where((col("at") == last_index).eqNullSafe(True))
    typed = deduplicated.withColumn("value_type", _infer_json_type(get("values", "at")))
    return typed.groupBy("file_name", "field_name", "value_type").agg(
        F.sum("count").alias("lines")
    )


def _with_fields(lines: DataFrame, data_type: DataType) -> DataFrame:
    """Add `_fields`, which is null unless the line is exactly one valid JSON object.

    Spark ignores trailing content after a JSON value. To detect extra content, the line is parsed inside
    an array, between two sentinels built from its own hash, which the line itself cannot contain.
    The parser reads `_wrapped`: the line with each lossy number turned into a string delimited by `_wrapper`.
    """
    line_hash = xxhash64("line_text").cast("string")
    wrapper = col("_wrapper")
    replacement = concat(lit('$1"'), wrapper, lit("$2"), wrapper, lit('"'))
    lines = lines.withColumn("_wrapper", concat(lit("<"), line_hash, lit(">")))
    lines = lines.withColumn(
        "_wrapped", regexp_replace("line_text", _NEXT_LOSSY_NUMBER, replacement)
    )
    sentinel = concat(lit('{"order_id":'), line_hash, lit("}"))
    envelope = concat(
        lit('{"list":['), concat_ws(",", sentinel, "_wrapped", sentinel), lit("]}")
    )
    schema = StructType().add("list", ArrayType(data_type)).add("fault", StringType())
    parsed = lines.withColumn(
        "_frame",
        from_json(
            envelope,
            schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
        ),
    )
    before, fields, after = (get("_frame.list", index) for index in range(3))
    is_valid = (
        isnull("_frame.fault")
        & (before["order_id"] == line_hash)
        & (after["order_id"] == line_hash)
    )
    return parsed.withColumn("_fields", when(is_valid, fields)).drop("_frame")


def _unwrap_numbers(value: Column) -> Column:
    """Restore wrapped numbers to their original text, including those nested in objects or arrays."""
    wrapper_pattern = concat(lit('"?'), "_wrapper", lit('"?'))
    return when(
        value.contains(col("_wrapper")), regexp_replace(value, wrapper_pattern, "")
    ).otherwise(value)


def _is_quoted_number(name: str) -> Column:
    """Check whether a numeric field was written as a JSON string.

    Parsed as strings, 2 and "2" are identical, so the few lines that could contain the latter are parsed again.
    """
    text = col("_wrapped")
    quoted = concat(lit('"'), col("_fields")[name], lit('"'))
    has_escaped_digit = text.contains("\\u002") | text.contains("\\u003")
    value_type = schema_of_variant(
        from_json(text, f"{name} variant", _STRICT_JSON_OPTIONS)[name]
    )
    return when(text.contains(quoted) | has_escaped_digit, value_type == "STRING")


def _infer_json_type(outline: Column) -> Column:
    return (
        when(outline.isNull(), "null")
        .when(outline == "", "string")
        .when(outline.isin("true", "false"), "boolean")
        .when(outline.startswith("{"), "object")
        .when(outline.startswith("["), "array")
        .when(outline.isin("0", "-0"), "integer")
        .otherwise("decimal")
    )
