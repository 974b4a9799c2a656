"""Date and timestamp expressions.

All warehouse timestamps are UTC values stored as ``timestamp_ntz``. These expressions never
convert through a time-zone-aware type, so results do not depend on the session time zone.
"""

from collections.abc import Collection
from datetime import date, datetime, timezone
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"

_ISO_UTC_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(?=(Z|\+00:00)?\z)"
# A calendar, ordinal or week date plus a time, both in extended format or both in basic format.
_ISO_EXTENDED_PATTERN = (
    r"-(\d\d-\d\d|\d{3}|W\d\d-[1-7])[T ]\d\d(:\d\d(:\d\d([.,]\d+)?)?)?"
)
_ISO_BASIC_PATTERN = r"(\d{4}|\d{3}|W\d\d[1-7])[T ]\d\d(\d\d(\d\d([.,]\d+)?)?)?"
_ISO_PATTERN = rf"^(?!0000)\d{{4}}({_ISO_EXTENDED_PATTERN}|{_ISO_BASIC_PATTERN})(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?\z"
# Capture groups: hour, minute, second, fraction, offset sign, offset hours, offset minutes.
_TIME_OF_DAY_PATTERN = r"[T ](\d\d):?(\d\d)?:?(\d\d)?[.,]?(\d*)([+-]?)(\d\d)?:?(\d*)"
_MAX_RANGES = 16


def parse_iso(column: str) -> Column:
    """Parse an ISO-8601 timestamp to UTC, or null if invalid. A missing offset is treated as UTC.

    The common format takes a fast path with a single regex match. Only the other formats are
    parsed component by component.
    """

    def extract_group(index: int) -> str:
        return f"regexp_extract({column}, r'{_TIME_OF_DAY_PATTERN}', {index})"

    time_of_day = ", ':', ".join(
        f"lpad({extract_group(index)}, 2, '0')" for index in (1, 2, 3)
    )
    local_timestamp = f"concat({_calendar_date_sql(column)}, ' ', {time_of_day}, '.', {extract_group(4)}, '0')"
    offset_hours, offset_minutes = (
        f"int(concat({extract_group(5)}, '0', {extract_group(index)}))"
        for index in (6, 7)
    )
    return expr(f"""
        coalesce(
            try_cast(regexp_substr({column}, r'{_ISO_UTC_PATTERN}') AS timestamp_ntz),
            CASE WHEN {column} RLIKE r'{_ISO_PATTERN}'
                THEN try_cast({local_timestamp} AS timestamp_ntz) - make_dt_interval(0, {offset_hours}, {offset_minutes})
            END
        )
    """)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(f"date({column})")


def interval_since_epoch(column: str) -> Column:
    """Return the exact interval since the epoch, which can be negated to sort newest first."""
    return expr(f"{column} - TIMESTAMP_NTZ '1970-01-01'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double")


def is_in_dates(date_expr: str, dates: Collection[date | None]) -> Column:
    """Check whether the SQL expression ``date_expr`` is in ``dates``, where ``None`` matches null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, dates)))
    return _combine_date_predicates(
        date_expr, dates, [f"{date_expr} IN ({date_literals})"] if date_literals else []
    )


def is_in_date_ranges(date_expr: str, dates: Collection[date | None]) -> Column:
    """Match a superset of :func:`is_in_dates` using a few ranges that exclude the largest gaps.

    Parquet data skipping applies to each range, whereas a long IN list is pushed down as only its
    minimum and maximum.
    """
    sorted_dates = sorted(filter(None, dates))
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_dates)
        if (after - before).days > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [
            *sorted_dates[:1],
            *(bound for gap in largest_gaps for bound in gap),
            *sorted_dates[-1:],
        ]
    )
    ranges = zip(bounds[::2], bounds[1::2])
    return _combine_date_predicates(
        date_expr,
        dates,
        [
            f"{date_expr} BETWEEN DATE '{start}' AND DATE '{end}'"
            for start, end in ranges
        ],
    )


def _calendar_date_sql(column: str) -> str:
    """Return SQL for an ISO-8601 date as ``yyyy-MM-dd``; null for an invalid ordinal day or week."""
    year = f"left({column}, 4)"
    date_suffix = f"replace(regexp_extract({column}, '^....([^T ]+)', 1), '-', '')"
    ordinal_date = f"date_add(make_date(int({year}), 1, 1), int({date_suffix}) - 1)"
    # ISO week 1 is the week that contains 4 January.
    jan_4 = f"make_date(int({year}), 1, 4)"
    week = f"int(substr({date_suffix}, 2, 2))"
    week_date = f"date_add({jan_4}, 7 * {week} + int(right({date_suffix}, 1)) - 8 - weekday({jan_4}))"
    return f"""
        CASE WHEN contains({column}, 'W')
            THEN if(weekofyear({week_date}) = {week}, string({week_date}), NULL)
            WHEN length({date_suffix}) = 3 THEN if(year({ordinal_date}) = int({year}), string({ordinal_date}), NULL)
            ELSE concat({year}, regexp_replace({date_suffix}, '..', '-$0'))
        END
    """


def _combine_date_predicates(
    date_expr: str, dates: Collection[date | None], predicates: list[str]
) -> Column:
    return expr(
        " OR ".join([*predicates, f"{date_expr} IS NULL" if None in dates else "false"])
    )
