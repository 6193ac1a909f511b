"""clinistar: a Spark-native clinical data warehouse.

The package lands raw hospital extracts, conforms them to declared schemas,
builds a star schema (six dimensions and one fact table) and publishes it as
catalogued CSV, Parquet and JSON tables. Every step is a plain function over
Spark DataFrames, so Catalyst sees whole plans and can prune, push down and
reuse shuffles across steps.

Sub-packages:

- ``sources``: Parquet and CSV readers, the raw-zone file inventory.
- ``sinks``: file sinks, raw landing, JDBC export.
- ``operators``: mapping, projection, distinct rows, generated keys,
  skew-balanced joins, profiling and data-quality checks.
- ``functions``: column expressions (date forms, CSV text helpers).
- ``plans``: the star schema, the warehouse build and the catalog.
- ``streaming``: incremental ingestion of newly delivered raw files.
- ``jobs``: one ready-to-run job per report, each taking a session and the
  folder that holds the source tables.
"""

__version__ = "0.1.0"
