"""Road-collision analytics on Spark.

The package answers safety questions over six crash-record extracts (persons, units,
charges, property damage, licence endorsements and restrictions). Every analysis is a
plain function from DataFrames to a DataFrame, so Catalyst plans it end to end:

- ``crashlens.sources``: declared table schemas, Parquet and CSV readers, the CSV writer
  and the working-folder convention for jobs that store results.
- ``crashlens.functions``: reusable column expressions (who is a driver, what is a car,
  the damage level inside a label, ...).
- ``crashlens.operators``: composable DataFrame operators (filters, grouped counts,
  deterministic ranking, pair counting without materialising joins, latest versions).
- ``crashlens.plans``: the ten safety analyses, their corrected readings, breakdowns,
  data-quality profiles and the batch report jobs.
- ``crashlens.streaming``: Structured Streaming jobs that keep current tables and totals
  up to date as rows arrive.
"""

__version__ = "0.1.0"
