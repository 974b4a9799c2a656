"""Event validation: one ordered rule set for raw JSON lines and typed feed records.

Every line gets a verdict regardless of its content, so one bad line never fails a load.
In a JSON line, a key with a null value counts as present; only an absent key is missing. In the
feed, a null means that the field was not sent.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tillhouse.functions import json_text
from tillhouse.functions.times import parse_iso
from tillhouse.operators.ranking import first_per_key
from tillhouse.sources.feed import ARRIVAL_ORDER
from tillhouse.vocabulary import CART_EVENT_TYPES, EVENT_TYPES, REQUIRED_KEYS, TEXT_KEYS


class ValidationRule(NamedTuple):
    """A verdict, the SQL failure condition that triggers it, and its quarantine error message."""

    verdict: str
    is_broken: str
    message: str


VALID = "valid"
_IS_CART = f"event_type IN {CART_EVENT_TYPES}"
# The quantity passed validation as a number but overflows the stored column's type.
HAS_OVERSIZED_QUANTITY = f"verdict = '{VALID}' AND {_IS_CART} AND quantity IS NULL"

# The first failing rule sets the verdict. Messages are stored in the quarantine in this format:
# %1$s is the event ID, %2$s the missing keys, %3$s the event type and %4$s the quoted event type.
RULES = (
    ValidationRule("malformed_json", "NOT is_json", "malformed json"),
    ValidationRule("not_an_object", "NOT is_object", "not an object"),
    ValidationRule(
        "missing_fields", "missing_keys != ''", "event %1$s missing fields: [%2$s]"
    ),
    ValidationRule(
        "unknown_event_type",
        f"event_type IS NULL OR event_type NOT IN {EVENT_TYPES}",
        "unknown event_type: %4$s",
    ),
    ValidationRule(
        "missing_price_quantity",
        f"{_IS_CART} AND NOT has_amounts",
        "event %1$s is %3$s but missing price/quantity",
    ),
    ValidationRule(
        "invalid_price",
        f"{_IS_CART} AND (price IS NULL OR isnan(price))",
        "invalid price",
    ),
    ValidationRule(
        "negative_price", f"{_IS_CART} AND price < 0", "event %1$s has negative price"
    ),
    ValidationRule(
        "invalid_quantity", f"{_IS_CART} AND sent_quantity IS NULL", "invalid quantity"
    ),
    ValidationRule(
        "non_positive_quantity",
        f"{_IS_CART} AND sent_quantity <= 0",
        "event %1$s has non-positive quantity",
    ),
    ValidationRule(
        "invalid_timestamp", "has_time AND event_ts IS NULL", "invalid timestamp"
    ),
    ValidationRule("null_event_id", "event_id IS NULL", "null event_id"),
)
_MESSAGE_ARGUMENTS = r"""
    coalesce(event_id, if(contains(missing_keys, 'event_id'), '<unknown>', 'None')),
    missing_keys,
    event_type,
    coalesce(concat('\'', event_type, '\''), 'None')
"""

# Helper columns that the rules need in addition to the event columns.
_CHECK_COLUMNS = (
    "is_json",
    "is_object",
    "missing_keys",
    "has_amounts",
    "has_time",
    "sent_quantity",
)

# Amounts are parsed as variants to distinguish 9.99 from "9.99" and null from absent.
_AMOUNT_COLUMNS = ("price", "quantity")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` and add ``verdict`` and ``error_message``."""
    return apply_rules(parse_lines(lines))


def validate_all_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`validate_lines`, but keep blank lines, with a null verdict."""
    verdict = when(~json_text.is_blank("line_text"), col("verdict"))
    return apply_rules(_parse_all_lines(lines)).withColumn("verdict", verdict)


def fails_stored_rules() -> Column:
    """Return a predicate for events that :func:`validate_stored_events` would reject."""
    has_valid_amounts = "price >= 0 AND price < double('inf') AND quantity > 0"
    is_valid_event = (
        f"event_type IN {EVENT_TYPES} AND (NOT {_IS_CART} OR {has_valid_amounts})"
    )
    return expr(f"({is_valid_event}) IS NOT TRUE")


def validate_stored_events(events: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``error_message`` to stored events. Null amounts count as missing."""
    finite_or_nan = expr("if(abs(price) = double('inf'), double('nan'), price)")
    with_checks = events.withColumn("price", finite_or_nan).selectExpr(
        "*",
        "true AS is_json",
        "true AS is_object",
        "'' AS missing_keys",
        "price IS NOT NULL AND quantity IS NOT NULL AS has_amounts",
        "false AS has_time",
        "quantity AS sent_quantity",
    )
    return apply_rules(with_checks)


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``error_message`` to feed records. Supports streaming DataFrames."""
    with_checks = feed.selectExpr(
        "*",
        "true AS is_json",
        "true AS is_object",
        _missing_keys_sql(f"{name} IS NULL" for name in (*TEXT_KEYS, "event_ts")),
        "price IS NOT NULL AND quantity IS NOT NULL AS has_amounts",
        "event_ts IS NOT NULL AS has_time",
        "quantity AS sent_quantity",
    )
    return apply_rules(with_checks)


def is_valid() -> Column:
    """Return a predicate for validated rows that passed every rule."""
    return expr(f"verdict = '{VALID}'")


def first_valid_deliveries(feed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate to each event's first valid delivery, ignoring any earlier invalid ones."""
    return first_per_key(
        validate_feed(feed).filter(is_valid()), "event_id", ARRIVAL_ORDER, columns
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` into event columns and the rules' helper columns.

    A line is parsed only once, unless it is not a JSON object or has a null required field.
    """
    return _parse_all_lines(lines.filter(~json_text.is_blank("line_text")))


def _parse_all_lines(lines: DataFrame) -> DataFrame:
    has_null = " OR ".join(f"_sent.{key} IS NULL" for key in REQUIRED_KEYS)
    keys = f"if(_sent IS NOT NULL AND ({has_null}), {json_text.object_keys('line_text')}, NULL)"
    parsed = json_text.with_parsed_object(
        lines, "_sent", "line_text", REQUIRED_KEYS, _AMOUNT_COLUMNS
    )
    typed = parsed.withColumns(
        {
            "_keys": expr(keys),
            "price": json_text.to_finite_double("_sent.price"),
            "sent_quantity": json_text.to_finite_double("_sent.quantity"),
            "event_ts": parse_iso("_sent.timestamp"),
            "is_json": expr(
                f"_sent IS NOT NULL OR {json_text.is_single_json_value('line_text')}"
            ),
        }
    )
    output_exprs = [
        *(f"_sent.{key}" for key in TEXT_KEYS),
        "price",
        "try_cast(rint(sent_quantity) AS int) AS quantity",
        "event_ts",
        "is_json",
        "_sent IS NOT NULL AS is_object",
        _missing_keys_sql(
            f"NOT array_contains(_keys, '{key}')" for key in REQUIRED_KEYS
        ),
        "_sent.price IS NOT NULL AND _sent.quantity IS NOT NULL AS has_amounts",
        "_sent.timestamp IS NOT NULL AS has_time",
        "sent_quantity",
    ]
    # inline() blocks predicate pushdown, so a filter on the verdict does not repeat the parsing.
    return typed.selectExpr(
        *lines.columns, f"inline(array(struct({', '.join(output_exprs)})))"
    )


def apply_rules(parsed: DataFrame) -> DataFrame:
    """Add the first failing rule's ``verdict`` and ``error_message``, and drop helper columns."""
    verdict_cases = " ".join(
        f"WHEN {rule.is_broken} THEN '{rule.verdict}'" for rule in RULES
    )
    message_cases = " ".join(
        f"WHEN '{rule.verdict}' THEN '{rule.message}'" for rule in RULES
    )
    message = f"format_string(CASE verdict {message_cases} END, {_MESSAGE_ARGUMENTS})"
    validated = parsed.selectExpr(
        "*", f"CASE {verdict_cases} ELSE '{VALID}' END AS verdict"
    )
    output_cols = [name for name in validated.columns if name not in _CHECK_COLUMNS]
    return validated.selectExpr(
        *output_cols, f"if(verdict = '{VALID}', NULL, {message}) AS error_message"
    )


def _missing_keys_sql(conditions: Iterable[str]) -> str:
    """Build SQL that lists the required keys whose condition holds, quoted for the message."""
    quoted = [
        rf"if({is_missing}, '\'{key}\'', NULL)"
        for key, is_missing in zip(REQUIRED_KEYS, conditions)
    ]
    return f"concat_ws(', ', {', '.join(quoted)}) AS missing_keys"
