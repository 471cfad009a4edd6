"""orderlens: Spark jobs that profile, validate, clean and enrich marketplace order data.

The library is organised in layers:

* ``functions``  -- column expressions (time parsing, label normalisation, money).
* ``sources``    -- readers and writers: declared-schema raw tables, CSV, Parquet,
  catalog staging tables.
* ``operators``  -- generic DataFrame operators that take column names: key checks,
  profiles, exact quantiles, keep-first deduplication, anti-join counts.
* ``plans``      -- the order jobs that bind those operators to the shop tables.
* ``streaming``  -- Structured Streaming versions of the cleaning and revenue jobs.

Every job takes and returns DataFrames; only guards, quantile brackets and sinks
trigger Spark actions.
"""

__version__ = "0.1.0"
