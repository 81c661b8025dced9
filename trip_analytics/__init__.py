"""Ride-hailing trip analytics on Spark.

Loads monthly for-hire trip files and a zone lookup into a raw layer, cleans and
enriches the trips, publishes a star schema whose fact is clustered by pickup
time, gates each rebuild with data-quality checks, and answers reporting,
dashboard and analysis questions over the fact.

Subpackages:

* ``functions`` - column-level rules (provider decode, flags, validity, rounding).
* ``sources``   - readers for the input tables, the raw table, the zone CSV and
  the table store that publishes gold tables safely.
* ``operators`` - DataFrame transformations: staging, enrichment, gold builders,
  quality checks, reports, dashboards and analyses.
* ``plans``     - one job per published query, taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming loaders for newly landed monthly files.
"""

__version__ = "0.1.0"
