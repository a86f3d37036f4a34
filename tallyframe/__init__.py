"""tallyframe: retail and marketplace data jobs expressed as Spark DataFrame and SQL plans.

Sub-packages:

* ``sources``   - readers and writers: declared-schema loads, multi-line CSV, zipped CSV,
                  spreadsheet workbooks, CSV and Parquet sinks.
* ``functions`` - column expressions shared by the jobs (text-to-number, text-to-timestamp,
                  the user-defined square function).
* ``operators`` - reusable DataFrame operators: survivor deduplication, latest-state
                  selection, whole-table windows that scale past one partition, row changes
                  (delete, update, merge) and JSON reply flattening.
* ``tables``    - stored tables: catalog tables that are replaced atomically, and versioned
                  tables with history, time travel, restore and expiry.
* ``plans``     - the jobs themselves: restaurant reports, marketplace ETL and KPIs, outlet
                  stock wrangling, churn workbook and model, statistics-service replies.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
