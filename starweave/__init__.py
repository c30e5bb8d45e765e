"""starweave: batch analytics on Spark, from messy source rows to business answers.

The package is a set of plain DataFrame transforms:

* ``functions``  – Column -> Column cleaning and parsing helpers.
* ``operators``  – DataFrame -> DataFrame building blocks (cleaning, dense keys,
  dimensions, lookups, validation, rollups, top-k).
* ``sources``    – readers and writers (CSV, Parquet layouts, JDBC, workbooks).
* ``plans``      – the business jobs built from those blocks: flights, sales,
  spend, catalogue and taxi trips.
* ``streaming``  – the incremental demand job on Structured Streaming.
"""

__version__ = "0.1.0"
