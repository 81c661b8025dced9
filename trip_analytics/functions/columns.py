"""Column expressions for the trip rules.

Everything here returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation and never calls back into Python.
Timestamps are ``timestamp_ntz`` (wall-clock, no zone); the helpers below are
written so that their results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence code to provider name, as the trip files use them.
PROVIDER_NAMES = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}

# Zone ids that stand for "Unknown" (264) and "N/A" (265) rather than a place.
PLACEHOLDER_ZONE_IDS = (264, 265)

# A monthly file is named like tripdata_hv_2021-01.parquet; the month is the
# YYYY-MM right before the extension.
MONTH_IN_FILE_NAME = r"(\d{4}-\d{2})\.parquet"

_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_SECOND = 1_000_000

# From here on a double holds no fraction, so there is nothing to round.
_ROUNDING_LIMIT = 2.0**52


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_provider(licence: Column | str) -> Column:
    """Provider name for an exact licence code, else NULL (the row is kept)."""
    licence = _col(licence)
    expr = None
    for code, name in PROVIDER_NAMES.items():
        expr = F.when(licence == code, name) if expr is None else expr.when(licence == code, name)
    return expr


def yes_flag(flag: Column | str) -> Column:
    """True for exactly 'Y', NULL for NULL, false for anything else ('y', ' ')."""
    return _col(flag) == F.lit("Y")


def airport_flag(fee: Column | str) -> Column:
    """A trip is an airport trip when its airport fee is positive; never NULL."""
    return F.coalesce(_col(fee), F.lit(0.0)) > 0


def is_valid_trip(
    pickup: Column | str = "pickup_datetime",
    dropoff: Column | str = "dropoff_datetime",
    miles: Column | str = "trip_miles",
) -> Column:
    """Dropoff strictly after pickup and non-negative miles; NULL in any is invalid."""
    return F.coalesce(valid_trip_filter(pickup, dropoff, miles), F.lit(False))


def valid_trip_filter(
    pickup: Column | str = "pickup_datetime",
    dropoff: Column | str = "dropoff_datetime",
    miles: Column | str = "trip_miles",
) -> Column:
    """The validity rule as a filter condition: NULL (unknown) drops the row just as false does.

    Without the ``coalesce`` of :func:`is_valid_trip`, Spark can push
    ``trip_miles >= 0`` and the NOT NULL checks into the Parquet scan, which
    skips row groups by their statistics.
    """
    return (_col(dropoff) > _col(pickup)) & (_col(miles) >= 0)


def source_month(file_name: Column | str) -> Column:
    """YYYY-MM of a monthly file name, NULL when the name carries no month."""
    # Unlike a CASE, this searches each name once.
    return F.nullif(F.regexp_extract(_col(file_name), MONTH_IN_FILE_NAME, 1), F.lit(""))


def month_of(ts: Column | str) -> Column:
    """YYYY-MM of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    since = (_col(ts) - F.expr(_EPOCH_NTZ_SQL)).cast("interval second")
    return (since.cast("decimal(20,6)") * _MICROS_PER_SECOND).cast("bigint")


def wall_clock(value: dt.datetime) -> Column:
    """A fixed wall-clock time, the same in every session and process time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def whole_seconds(ts: Column | str) -> Column:
    """Whole seconds of a wall-clock time since the year 1. No time is earlier, so fractions are always rounded down."""
    return (_col(ts) - F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")).cast("bigint")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Number of whole-second boundaries crossed from start to end.

    Both ends are truncated to the second first, so 12:00:00.9 to 12:00:01.1
    counts one second.
    """
    return whole_seconds(end) - whole_seconds(start)


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour, still wall-clock."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    ``round`` on a double rounds the binary value, so 1.005 can become 1.0;
    going through a decimal rounds the value as written, giving 1.01.
    """
    value = _col(value)
    exact = F.round(value.cast("decimal(38,9)"), digits).cast("double")
    return F.when(F.abs(value) < F.lit(_ROUNDING_LIMIT), exact).otherwise(value)


#: From here on a double stands for itself in :func:`exact_sum`; smaller ones are summed in fixed point.
_FIXED_POINT_LIMIT = 1e15


def exact_sum(value: Column | str) -> Column:
    """The sum of an amount, the same in every order of rows; NULL counts as 0.

    Amounts are added as decimals, which lose nothing to rounding. Only amounts too large for them are added as doubles.
    """
    value = _col(value)
    small = F.abs(value) < _FIXED_POINT_LIMIT
    fixed = F.sum(F.when(small, value).cast("decimal(24,9)")).cast("double")
    return F.coalesce(fixed, F.lit(0.0)) + F.coalesce(F.sum(F.when(~small, value)), F.lit(0.0))


def exact_mean(value: Column | str) -> Column:
    """The mean of the known amounts, the same in every order of rows."""
    return exact_sum(value) / F.nullif(F.count(_col(value)), F.lit(0))


def percent(part: Column | str, whole: Column | str, digits: int | None = None) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL; optionally rounded."""
    pct = F.lit(100.0) * _col(part).cast("double") / F.nullif(_col(whole).cast("double"), F.lit(0.0))
    return pct if digits is None else round_half_up(pct, digits)
