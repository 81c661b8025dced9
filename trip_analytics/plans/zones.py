"""Zone lookup revision jobs: load, upsert, diff and trip impact, with SQL for DuckDB.

The revised lookup arrives as CSV text (``zone_file_lines``: one row per line).
The load and merge jobs keep their lookup in a table store under a fresh folder
of the session's shared root, so the old lookup stays readable whatever the
outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from trip_analytics.operators import zone_updates as ops
from trip_analytics.operators.zone_history import parse_revisions, with_dated_zones, zone_history
from trip_analytics.plans.common import load_fact, load_staged
from trip_analytics.schemas import ZONE_LOOKUP_COLUMNS, ZONE_LOOKUP_SCHEMA
from trip_analytics.sources.storage import TableStore, new_work_dir
from trip_analytics.sources.tables import read_zone_file_lines, read_zone_lookup, read_zone_revision_lines
from trip_analytics.sources.zone_csv import error_lines, parse_zone_lines, valid_zone_rows

LOOKUP_TABLE = "zone_lookup"
QUARANTINE_TABLE = "zone_lookup_rejects"
HISTORY_TABLE = "zone_lookup_history"


def replace_lookup_if_clean(store: TableStore, lines: DataFrame) -> tuple[int, int, int]:
    """Parse the file; replace the stored lookup only when no line is in error.

    Returns (rows_parsed, rows_loaded, errors). The parsed lines are counted
    once, and only a clean file is written, so a failing file never touches the
    current lookup.
    """
    parsed = parse_zone_lines(lines)
    counts = ops.parse_counts(parsed).first()
    parsed_rows, errors = int(counts["rows_parsed"]), int(counts["errors"])
    if errors:
        return parsed_rows, 0, errors
    rows = valid_zone_rows(parsed).select(*ZONE_LOOKUP_COLUMNS)
    store.replace(LOOKUP_TABLE, rows.coalesce(1))
    return parsed_rows, parsed_rows, 0


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revised lookup CSV over the current lookup and report the counts."""
    store = TableStore(spark, new_work_dir(spark, "zones"))
    store.replace(LOOKUP_TABLE, read_zone_lookup(spark, data_dir).coalesce(1))
    parsed_rows, loaded, errors = replace_lookup_if_clean(store, read_zone_file_lines(spark, data_dir))
    return spark.createDataFrame([(parsed_rows, loaded, errors)], "rows_parsed bigint, rows_loaded bigint, errors bigint")


# The same parsing rules in DuckDB SQL.
PARSED_LINES_CTE = r"""lines_text AS (
  SELECT line_no, regexp_replace(line, chr(13) || '$', '') AS t FROM zone_file_lines
),
data_lines AS (
  SELECT line_no,
    regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS well_formed,
    list_transform(regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda f: CASE WHEN f = '' THEN NULL WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
  FROM lines_text WHERE line_no <> 1 AND trim(t) <> ''
),
parsed AS (
  SELECT line_no, fields,
    CASE WHEN NOT well_formed THEN 'malformed_quotes' WHEN len(fields) <> 4 THEN 'field_count'
      WHEN NOT COALESCE(regexp_full_match(fields[1], '-?[0-9]{1,18}'), FALSE) THEN 'bad_location_id' END AS reason
  FROM data_lines
),
valid AS (
  SELECT line_no, CAST(fields[1] AS BIGINT) AS LocationID, fields[2] AS Borough, fields[3] AS Zone,
    fields[4] AS service_zone
  FROM parsed WHERE reason IS NULL
)"""

LOAD_ZONE_LOOKUP_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT COUNT(*) AS rows_parsed,
  CASE WHEN COUNT(*) FILTER (WHERE reason IS NOT NULL) = 0 THEN COUNT(*) ELSE 0 END AS rows_loaded,
  COUNT(*) FILTER (WHERE reason IS NOT NULL) AS errors
FROM parsed"""


def merge_zone_lookup_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid revised lines into the lookup by id; quarantine the bad lines.

    Writes the quarantine (line_no, reason, line) and the merged lookup, and
    returns the merged lookup with each row's change. Running it again on the
    same inputs gives the same lookup.
    """
    store = TableStore(spark, new_work_dir(spark, "zones"))
    lines = read_zone_file_lines(spark, data_dir)
    parsed = parse_zone_lines(lines)
    store.replace(QUARANTINE_TABLE, error_lines(parsed, lines).coalesce(1))
    merged = ops.merge_zone_update(read_zone_lookup(spark, data_dir), valid_zone_rows(parsed))
    store.replace(LOOKUP_TABLE, merged.coalesce(1))
    return store.read(LOOKUP_TABLE, StructType([*ZONE_LOOKUP_SCHEMA.fields, StructField("change", StringType())]))


MERGE_ZONE_LOOKUP_UPDATE_SQL = f"""WITH {PARSED_LINES_CTE},
latest AS (
  SELECT LocationID, arg_max(struct_pack(Borough := Borough, Zone := Zone, service_zone := service_zone), line_no) AS r
  FROM valid GROUP BY LocationID
),
new AS (SELECT LocationID, r.Borough AS Borough, r.Zone AS Zone, r.service_zone AS service_zone FROM latest),
compared AS (
  SELECT n.LocationID, n.Borough, n.Zone, n.service_zone, COUNT(c.LocationID) AS current_rows,
    COUNT(*) FILTER (WHERE c.LocationID IS NOT NULL AND (c.Borough IS DISTINCT FROM n.Borough
      OR c.Zone IS DISTINCT FROM n.Zone OR c.service_zone IS DISTINCT FROM n.service_zone)) AS diff
  FROM new n LEFT JOIN zone_lookup c ON c.LocationID = n.LocationID
  GROUP BY 1, 2, 3, 4
)
SELECT LocationID, Borough, Zone, service_zone,
  CASE WHEN current_rows = 0 THEN 'inserted' WHEN diff > 0 THEN 'updated' ELSE 'unchanged' END AS change
FROM compared
UNION ALL
SELECT LocationID, Borough, Zone, service_zone, 'kept' FROM zone_lookup
WHERE LocationID NOT IN (SELECT LocationID FROM new)"""


def zone_lookup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids whose rows differ between the current lookup and the revised file's valid lines."""
    valid = valid_zone_rows(parse_zone_lines(read_zone_file_lines(spark, data_dir)))
    return ops.zone_lookup_diff(read_zone_lookup(spark, data_dir), valid)


_DIFF_CTE = f"""{PARSED_LINES_CTE},
old AS (SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup),
new AS (SELECT LocationID, Borough, Zone, service_zone FROM valid),
differing AS (
  SELECT DISTINCT LocationID FROM ((SELECT * FROM old EXCEPT SELECT * FROM new)
    UNION ALL (SELECT * FROM new EXCEPT SELECT * FROM old))
),
counts AS (
  SELECT LocationID, CAST(SUM(o) AS BIGINT) AS old_rows, CAST(SUM(n) AS BIGINT) AS new_rows FROM (
    SELECT LocationID, 1 AS o, 0 AS n FROM old UNION ALL SELECT LocationID, 0, 1 FROM new
  ) GROUP BY 1
),
diff AS (
  SELECT d.LocationID,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS status,
    old_rows, new_rows
  FROM differing d JOIN counts USING (LocationID)
)"""

ZONE_LOOKUP_DIFF_SQL = f"""WITH {_DIFF_CTE}
SELECT LocationID, status, old_rows, new_rows FROM diff"""


def zone_lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips picked up or dropped off in each zone id the revised file would change."""
    valid = valid_zone_rows(parse_zone_lines(read_zone_file_lines(spark, data_dir)))
    diff = ops.zone_lookup_diff(read_zone_lookup(spark, data_dir), valid)
    return ops.zone_change_impact(diff, load_fact(spark, data_dir))


def zone_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone's names and the period in which they held, from all dated revisions.

    Writes the lines in error (line_id, revision_date, reason) to quarantine and the history to its table.
    """
    store = TableStore(spark, new_work_dir(spark, "zones"))
    lines = read_zone_revision_lines(spark, data_dir)
    parsed = parse_revisions(lines)
    store.replace(QUARANTINE_TABLE, parsed.where("reason IS NOT NULL").select("line_id", "revision_date", "reason"))
    store.replace(HISTORY_TABLE, zone_history(lines, parsed))
    return store.read(HISTORY_TABLE)


def trips_with_dated_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with the zone names of their pickup day, which later revisions don't rewrite."""
    return with_dated_zones(load_staged(spark, data_dir), zone_lookup_history(spark, data_dir))
