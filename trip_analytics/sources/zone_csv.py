"""Parse a zone lookup CSV held as (line_no, line) rows, entirely with Spark expressions.

The file's rules: line 1 is the header; blank lines are skipped; a trailing
carriage return ends a line; fields are separated by commas and may be wrapped
in double quotes, inside which a comma is literal and ``""`` stands for one
quote. An unquoted empty field is NULL, a quoted empty field an empty string.
A data line is an error when it does not split into exactly four fields or its
LocationID is not an integer.

Splitting is a regular expression and unquoting a higher-order ``transform``,
so every line is parsed inside the JVM, in parallel, with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: a quoted field (quotes doubled inside) or a run of non-comma,
# non-quote characters (possibly empty). The quantifiers are possessive, so a
# long malformed line fails in linear time instead of backtracking.
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# A well-formed line is fields separated by commas, nothing else.
WELL_FORMED_LINE = rf"^(?:{FIELD})(?:,(?:{FIELD}))*$"
# Each field with the comma before it (none before the first).
FIELD_WITH_SEPARATOR = rf"(?:^|,)({FIELD})"
INTEGER = r"^-?[0-9]+$"


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"')
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(f == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(f)


def parse_zone_lines(lines: DataFrame, *kept: str) -> DataFrame:
    """One row per data line: line_no, the four typed fields and an error reason.

    ``reason`` is NULL for a valid line, else ``malformed_quotes``,
    ``field_count`` or ``bad_location_id``. The header and blank lines are left
    out. Columns of ``lines`` named in ``kept`` stay beside them.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    data = lines.select("line_no", *kept, text.alias("_text")).filter(
        (F.col("line_no") != 1) & (F.trim(F.col("_text")) != "")
    )
    raw_fields = F.regexp_extract_all(F.col("_text"), F.lit(FIELD_WITH_SEPARATOR), 1)
    fields = F.transform(raw_fields, _unquote)
    parsed = data.select(
        "line_no",
        *kept,
        F.col("_text").rlike(WELL_FORMED_LINE).alias("_well_formed"),
        fields.alias("_fields"),
    )
    loc_text = F.get(F.col("_fields"), 0)
    reason = (
        F.when(~F.col("_well_formed"), "malformed_quotes")
        .when(F.size("_fields") != 4, "field_count")
        .when(F.coalesce(~loc_text.rlike(INTEGER), F.lit(True)) | loc_text.try_cast("bigint").isNull(), "bad_location_id")
    )
    return parsed.select(
        "line_no",
        *kept,
        F.when(reason.isNull(), loc_text.try_cast("bigint")).alias("LocationID"),
        F.when(reason.isNull(), F.get(F.col("_fields"), 1)).alias("Borough"),
        F.when(reason.isNull(), F.get(F.col("_fields"), 2)).alias("Zone"),
        F.when(reason.isNull(), F.get(F.col("_fields"), 3)).alias("service_zone"),
        reason.alias("reason"),
    )


def valid_zone_rows(parsed: DataFrame) -> DataFrame:
    """The valid parsed lines in the zone lookup's columns, with their line number."""
    return parsed.filter(F.col("reason").isNull()).select("line_no", "LocationID", "Borough", "Zone", "service_zone")


def error_lines(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines in error with their number, reason and original text, for quarantine."""
    return parsed.filter(F.col("reason").isNotNull()).select("line_no", "reason").join(
        lines.select("line_no", "line"), "line_no"
    )
