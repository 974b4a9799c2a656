"""Strict JSON parsing on top of ``from_json``.

``from_json`` stops at the end of the first value and ignores trailing content, so ``{...} junk``
and two concatenated objects would both be accepted. To detect this, each line is parsed as the
first element of a two-element array whose second element is a sentinel holding the line's
checksum. The sentinel is preserved only if the line is exactly one JSON value. Of the non-finite
number literals that the parser accepts, only ``NaN`` is allowed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '_damaged')"
)
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MAP_TYPE = "map<string,string>"


def is_blank(line_col: str) -> Column:
    """Check whether a line is empty or all whitespace. Most lines short-circuit before the regex."""
    return expr(rf"NOT (startswith({line_col}, '{{') OR {line_col} RLIKE r'(?U)\S')")


def with_parsed_object(
    df: DataFrame,
    output_col: str,
    line_col: str,
    string_keys: Sequence[str],
    variant_keys: Sequence[str],
) -> DataFrame:
    """Parse ``string_keys`` and ``variant_keys`` from ``line_col`` into the struct ``output_col``.

    The struct is null unless the line is exactly one JSON object. A variant cannot represent an
    object with duplicate keys, which fails the whole parse. Such lines are reparsed field by field,
    with an empty object as the placeholder for nested objects and arrays.
    """
    string_fields = ", ".join(f"{key} string" for key in string_keys)
    fields = ", ".join([string_fields, *(f"{key} variant" for key in variant_keys)])
    fallback_fields = [f"_texts.{key}" for key in string_keys] + [
        f"if(_texts.{key} LIKE '{{%' OR _texts.{key} LIKE '[%', parse_json('{{}}'), "
        f"from_json({line_col}, '{key} variant', {_JSON_OPTIONS}).{key}) AS {key}"
        for key in variant_keys
    ]
    string_schema = ", ".join(
        [string_fields, *(f"{key} string" for key in variant_keys)]
    )
    is_object = rf"{line_col} RLIKE r'^\s*\{{' AND {is_single_json_value(line_col)}"
    string_parse_sql = f"from_json({line_col}, '{string_schema}', {_JSON_OPTIONS})"
    fallback_sql = f"if({output_col} IS NULL AND {is_object}, {string_parse_sql}, NULL)"
    output_sql = f"if(_texts IS NULL, {output_col}, struct({', '.join(fallback_fields)}, '' AS _seal)) AS {output_col}"
    parsed_df = _with_strictly_parsed_object(
        df, output_col, line_col, f"struct<{fields}, _seal string>"
    )
    return parsed_df.withColumn("_texts", expr(fallback_sql)).selectExpr(
        *df.columns, output_sql
    )


def with_string_field(df: DataFrame, key: str, line_col: str) -> DataFrame:
    """Extract the field ``key`` as :func:`with_parsed_object` would, but without validation.

    The value is undefined if ``line_col`` is not exactly one JSON object.
    """
    return df.selectExpr(
        "*", f"inline(array(from_json({line_col}, '{key} string', {_JSON_OPTIONS})))"
    )


def is_single_json_value(line_col: str) -> str:
    """Return SQL that checks whether a line is exactly one JSON value of any type."""
    items = f"from_json(concat('[', {line_col}, ',', {_checksum_sql(line_col)}, ']'), 'array<string>', {_JSON_OPTIONS})"
    return f"(slice({items}, 2, 2) <=> array({_checksum_sql(line_col)}) AND NOT {_has_infinity_literal(line_col)})"


def object_keys(line_col: str) -> str:
    """Return SQL for the top-level keys of a JSON object, including keys with null values."""
    return f"map_keys(from_json({line_col}, '{_STRING_MAP_TYPE}', {_JSON_OPTIONS}))"


def to_finite_double(variant_col: str) -> Column:
    """Cast a variant to double, returning null for strings, booleans, JSON null, NaN and infinity."""
    number = f"try_variant_get({variant_col}, '$', 'double')"
    is_number = f"schema_of_variant({variant_col}) NOT IN ('STRING', 'BOOLEAN')"
    return expr(f"if({is_number} AND abs({number}) < double('inf'), {number}, NULL)")


def parse_object_members(df: DataFrame, line_col: str) -> DataFrame:
    """Keep rows where ``line_col`` is exactly one JSON object and add its ``members`` as an array.

    For duplicate keys, the last value is kept. ``"1"`` and ``1`` are indistinguishable when parsed
    as strings, so every string in the line is first prefixed with ``s``. :func:`member_key` and
    :func:`member_type` decode this prefix.
    """
    tagged_df = df.withColumn(
        "_tagged", regexp_replace(line_col, _STRING_TOKEN, '"s$1"')
    )
    members_sql = """
        CASE WHEN size(array_distinct(map_keys(_object))) = size(_object) THEN map_entries(_object)
        ELSE filter(
            reverse(map_entries(_object)),
            (member, place) -> array_position(reverse(map_keys(_object)), member.key) = place + 1
        ) END AS members
    """
    objects_df = _with_strictly_parsed_object(
        tagged_df, "_object", "_tagged", _STRING_MAP_TYPE
    ).filter("_object IS NOT NULL")
    return objects_df.selectExpr(*df.columns, members_sql)


def member_key(member_col: str) -> Column:
    """Return the key of a member produced by :func:`parse_object_members`."""
    return expr(f"substr({member_col}.key, 2)")


def member_type(member_col: str) -> Column:
    """Return the JSON type of a member produced by :func:`parse_object_members`."""
    return expr(f"""
        CASE coalesce(left({member_col}.value, 1), 'n')
            WHEN 's' THEN 'string'
            WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean'
            WHEN 'f' THEN 'boolean'
            WHEN '{{' THEN 'object'
            WHEN '[' THEN 'array'
            ELSE 'number'
        END
    """)


def _checksum_sql(line_col: str) -> str:
    return f"string(xxhash64({line_col}))"


def _has_infinity_literal(line_col: str) -> str:
    """Return SQL that detects an unquoted ``Infinity`` or ``INF``; valid JSON has no unquoted I."""
    unquoted_text = f"regexp_replace({line_col}, r'{_STRING_TOKEN}', '')"
    contains_infinity = (
        f"contains({line_col}, 'INF') OR contains({line_col}, 'Infinity')"
    )
    return f"(({contains_infinity}) AND contains({unquoted_text}, 'I'))"


def _with_strictly_parsed_object(
    df: DataFrame, output_col: str, line_col: str, object_type: str
) -> DataFrame:
    """Add the parsed object as ``output_col``, or null if the line is not exactly one JSON object.

    Parsing inside a generator ensures that it is evaluated once. With a plain projection, the
    optimizer would inline it into every downstream filter that references the result.
    """
    wrapped = f"""concat('{{"_items":[', {line_col}, ',{{"_seal":"', {_checksum_sql(line_col)}, '"}}]}}')"""
    parsed = f"from_json({wrapped}, '_items array<{object_type}>, _damaged string', {_JSON_OPTIONS})"
    is_well_formed = f"_damaged IS NULL AND size(_items) = 2 AND get(_items, 1)['_seal'] = {_checksum_sql(line_col)}"
    unwrapped = f"if({is_well_formed} AND NOT {_has_infinity_literal(line_col)}, get(_items, 0), NULL) AS {output_col}"
    return df.selectExpr("*", f"inline(array({parsed}))").selectExpr(
        *df.columns, unwrapped
    )
