"""tierline: a layered HR data warehouse built on Spark DataFrames.

Staged CSV, JSON and REST extracts are typed into staging tables with row
hashes, audit and lineage columns, merged into type-2 history tables with
surrogate keys, and published as denormalised reports.  Run logs of the
scheduled jobs are analysed for failures.  Batch and Structured Streaming
jobs share the same DataFrame transforms.

Sub-packages:

* ``functions``  column expressions: typing rules, hashes, text and time helpers
* ``sources``    staged files, CSV/JSON readers, load ledger, REST and JDBC inputs, CSV unload
* ``operators``  DataFrame-to-DataFrame building blocks (staging, history, report, audits, run log)
* ``plans``      end-to-end jobs over named tables, each taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the loads and alerts
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
