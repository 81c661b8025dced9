"""Zone CSV parsing and the lookup revision operators on hand-built lines."""

from __future__ import annotations

from trip_analytics.operators.zone_updates import merge_zone_update, parse_counts, zone_lookup_diff
from trip_analytics.schemas import ZONE_LOOKUP_SCHEMA
from trip_analytics.sources.zone_csv import parse_zone_lines, valid_zone_rows

LINES = [
    (1, '"LocationID","Borough","Zone","service_zone"'),
    (2, '"1","Northgate","Drift ""Old"" Park","Core Zone"'),
    (3, '2,"Eastport","Cobalt, Lower",""'),
    (4, '"3",,"Cedar Commons","Outer Zone"\r'),
    (5, ""),
    (6, '"4 4","Eastport","Typo Row","Outer Zone"'),
    (7, '"5","Hillcrest","Short Line"'),
    (8, '"6","Hillcrest","Bad "quote","Outer Zone"'),
    (9, '"1","Northgate","Drift Park Renamed","Core Zone"'),
]


def _parsed(spark):
    return parse_zone_lines(spark.createDataFrame(LINES, "line_no bigint, line string"))


def test_fields_quotes_and_nulls(spark):
    rows = {r.line_no: r for r in valid_zone_rows(_parsed(spark)).collect()}
    assert sorted(rows) == [2, 3, 4, 9]
    assert rows[2].Zone == 'Drift "Old" Park'
    assert rows[3].LocationID == 2 and rows[3].Zone == "Cobalt, Lower" and rows[3].service_zone == ""
    assert rows[4].Borough is None and rows[4].service_zone == "Outer Zone"


def test_error_lines_and_counts(spark):
    parsed = _parsed(spark)
    reasons = {r.line_no: r.reason for r in parsed.filter("reason IS NOT NULL").collect()}
    assert reasons == {6: "bad_location_id", 7: "field_count", 8: "malformed_quotes"}
    counts = parse_counts(parsed).first()
    assert (counts.rows_parsed, counts.errors) == (7, 3)


def test_merge_takes_latest_line_and_keeps_others(spark):
    current = spark.createDataFrame(
        [(1, "Northgate", "Drift Park", "Core Zone"), (3, None, "Cedar Commons", "Outer Zone"),
         (9, "Riverside", "Kept Zone", None), (9, "Riverside", "Kept Zone 2", None)],
        ZONE_LOOKUP_SCHEMA,
    )
    merged = {(r.LocationID, r.Zone): r.change for r in merge_zone_update(current, valid_zone_rows(_parsed(spark))).collect()}
    assert merged == {
        (1, "Drift Park Renamed"): "updated",
        (2, "Cobalt, Lower"): "inserted",
        (3, "Cedar Commons"): "unchanged",
        (9, "Kept Zone"): "kept",
        (9, "Kept Zone 2"): "kept",
    }


def test_diff_compares_row_sets(spark):
    current = spark.createDataFrame(
        [(1, "Northgate", "Drift Park", "Core Zone"), (3, None, "Cedar Commons", "Outer Zone"),
         (3, None, "Cedar Commons", "Outer Zone"), (7, "Eastport", "Gone", "N/A")],
        ZONE_LOOKUP_SCHEMA,
    )
    diff = {r.LocationID: (r.status, r.old_rows, r.new_rows) for r in zone_lookup_diff(current, valid_zone_rows(_parsed(spark))).collect()}
    # id 3 repeats an identical row: sets are equal, so it is not listed.
    assert diff == {1: ("changed", 1, 2), 2: ("added", 0, 1), 7: ("removed", 1, 0)}


def test_merge_job_leaves_shared_lookup_schema_unchanged(spark, data_root):
    from trip_analytics.plans.zones import merge_zone_lookup_update

    before = list(ZONE_LOOKUP_SCHEMA.fieldNames())
    merge_zone_lookup_update(spark, f"{data_root}/sf0.001").count()
    assert list(ZONE_LOOKUP_SCHEMA.fieldNames()) == before
