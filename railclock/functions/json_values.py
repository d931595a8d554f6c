"""Strict parsing of JSON documents of any size into one variant per record.

With a plain schema, ``from_json`` coerces numbers and objects to text for string fields. A variant preserves
each value's JSON type, so a field with a type mismatch can be detected and set to null without dropping
the rest of its record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from railclock.functions.expressions import let_sql
from railclock.session import set_default_conf

VARIANT_MAP_TYPE = "map<string,variant>"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_UNLIMITED = 2**31 - 1
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "flaw",
}

_JSON_TYPES = {
    StringType: "string",
    NumericType: "number",
    BooleanType: "boolean",
    ArrayType: "array",
    StructType: "object",
}


def _parse_json_sql(json_sql: str, schema: str, **limits: int) -> str:
    """Build SQL that parses a JSON object with ``schema``, setting the corrupt record field ``flaw`` on any error."""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in (_PARSER_OPTIONS | limits).items()
    )
    return f"from_json(concat({json_sql}), '{schema}, flaw string', map({options}))"


def _is_valid_json_sql(json_col: str) -> str:
    """Build SQL that checks for exactly one JSON value. The parser skips the value, so size and depth are unlimited.

    The input is wrapped two ways, since only a single value is valid as both an object member and an array element.
    """
    wrapped_inputs = [
        f"""'{{"skipped":{left}', {json_col}, '{right},"end":1}}'"""
        for left, right in (("", ""), "[]")
    ]
    checks = (
        _parse_json_sql(wrapped_sql, "end int", maxNestingDepth=_UNLIMITED)
        for wrapped_sql in wrapped_inputs
    )
    return " AND ".join(
        f"{check} <=> struct(1 AS end, string(NULL) AS flaw)" for check in checks
    )


def _parse_document_sql(spark: SparkSession, json_col: str, keyed: bool) -> str:
    """Build SQL that parses a JSON array (or object, if ``keyed``) into variants. Any other input yields null."""
    set_default_conf(spark, _ALLOW_DUPLICATE_KEYS_CONF, "true")
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"set {_ALLOW_DUPLICATE_KEYS_CONF} to true: the feed repeats member names, and the last must win"
        )
    document_type, opening, closing = (
        ("map<string,variant>", '{"":', "}") if keyed else ("array<variant>", "[", "]")
    )
    # The parser stops after one value. Append the checksum as a sentinel to force it to consume the whole input.
    checksum = f"crc32(binary({json_col}))"
    wrapped_sql = f"""'{{"values":[', {json_col}, ',{opening}', string({checksum}), '{closing}]}}'"""
    sentinel = (
        "get(map_values(parsed.values[1]), 0)" if keyed else "get(parsed.values[1], 0)"
    )
    first_record_pattern = r'\{\s*"' if keyed else r"\[\s*\{"
    document_sql = f"""CASE
        WHEN parsed.flaw IS NULL
            THEN if(size(parsed.values) = 2 AND try_cast({sentinel} AS bigint) = {checksum}, parsed.values[0], NULL)
        WHEN {json_col} RLIKE r'\\A\\s*{first_record_pattern}' AND {_is_valid_json_sql(json_col)}
            THEN raise_error(concat('a valid document has a record too large or deep to hold: ', left({json_col}, 200)))
    END"""
    return let_sql(
        "parsed",
        _parse_json_sql(wrapped_sql, f"values array<{document_type}>"),
        document_sql,
    )


def parse_array_records_sql(spark: SparkSession, json_col: str) -> str:
    """Build SQL that returns one variant per element if ``json_col`` is exactly one JSON array, or null otherwise.

    A document is never treated as invalid because of its size. Instead, the job fails if a single record exceeds
    the variant limits of 128 MiB or 1,000 nesting levels. Duplicate keys resolve to the last value.
    """
    return _parse_document_sql(spark, json_col, keyed=False)


def parse_object_records_sql(spark: SparkSession, json_col: str) -> str:
    """Like ``parse_array_records_sql``, but parse a JSON object into (``name``, ``value``) structs sorted by name."""
    sorted_keys_sql = "array_sort(transform(map_keys(document), (name, place) -> struct(name, place)))"
    records_sql = """transform(
        filter(places, (member, n) -> NOT member.name <=> get(places, n + 1).name),
        member -> struct(member.name AS name, map_values(document)[member.place] AS value)
    )"""
    return let_sql(
        "document",
        _parse_document_sql(spark, json_col, keyed=True),
        let_sql("places", sorted_keys_sql, records_sql),
    )


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    # The first three letters identify the variant type; all unlisted types are numeric.
    types_by_prefix = expr(
        "map('STR', 'string', 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array', 'VOI', 'null')"
    )
    return coalesce(
        try_element_at(types_by_prefix, substring(schema_of_variant(value), 1, 3)),
        lit("number"),
    )


def expected_json_type(data_type: DataType) -> str:
    """Return the JSON type required for values of the given Spark type."""
    return next(
        name
        for spark_type, name in _JSON_TYPES.items()
        if isinstance(data_type, spark_type)
    )


def to_variant_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with ``VariantType``, producing the input schema for ``strict_cast_sql``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        schema = StructType()
        for field in data_type:
            schema.add(field.name, to_variant_schema(field.dataType))
        return schema
    return VariantType()


def strict_cast_sql(value: str, data_type: DataType, renames: Mapping[str, str]) -> str:
    """Build SQL that casts each leaf of a ``to_variant_schema`` value to its declared type, or null on a mismatch."""
    if isinstance(data_type, ArrayType):
        return f"transform({value}, element -> {strict_cast_sql('element', data_type.elementType, renames)})"
    if isinstance(data_type, StructType):
        fields = {
            renames.get(field.name, field.name): strict_cast_sql(
                f"{value}.`{field.name}`", field.dataType, renames
            )
            for field in data_type
        }
        return f"if({value} IS NULL, NULL, struct({', '.join(f'{sql} AS `{name}`' for name, sql in fields.items())}))"
    # Numbers span several variant types, so exclude strings and booleans, the only other types castable to a number.
    target_type = data_type.simpleString().upper()
    type_predicate = (
        "NOT IN ('STRING', 'BOOLEAN')"
        if isinstance(data_type, NumericType)
        else f"= '{target_type}'"
    )
    return f"if(schema_of_variant({value}) {type_predicate}, try_cast({value} AS {target_type}), NULL)"
