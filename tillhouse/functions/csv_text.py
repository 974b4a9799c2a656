"""Column expressions for parsing CSV fields and formatting byte-exact CSV output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    printf,
    repeat,
    replace,
    rpad,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)

_DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+) *\z"
_MAX_DOUBLE_DIGITS = 17
# Spark's string cast is already the shortest form if it has no exponent and at most 15 digits.
_PLAIN_DECIMAL_PATTERN = r"^-?([\d.]{3,16}|Infinity|NaN)\z"


def parse_decimal(field: Column) -> Column:
    """Parse a field as a double, returning null unless it is a plain decimal number."""
    return when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))


def quote_field(text: Column) -> Column:
    """Quote a field only if it contains a comma, quote or line break. Null becomes empty."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def format_plain_decimal(number: Column) -> Column:
    """Format ``number`` as the shortest round-trip decimal, with a point and no exponent."""
    candidates = transform(
        sequence(lit(0), lit(_MAX_DOUBLE_DIGITS - 1)),
        lambda precision: printf(format_string("%%.%de", precision), F.abs(number)),
    )
    lossless = F.filter(
        candidates, lambda text: text.try_cast("double") == F.abs(number)
    )
    unsigned = get(transform(F.slice(lossless, 1, 1), _expand_scientific_notation), 0)
    as_text = number.cast("string")
    sign = when(as_text.startswith("-"), "-").otherwise("")
    return when(as_text.rlike(_PLAIN_DECIMAL_PATTERN), as_text).otherwise(
        concat(sign, unsigned)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."), lit(""))
    point_position = substring_index(scientific, "e", -1).try_cast("int") + 1
    integer_part = when(
        point_position > 0, rpad(digits, point_position, "0")
    ).otherwise("0")
    fractional_part = (
        when(point_position >= length(digits), "0")
        .when(point_position > 0, substr(digits, point_position + 1))
        .otherwise(concat(repeat(lit("0"), -point_position), digits))
    )
    return concat_ws(".", integer_part, fractional_part)
