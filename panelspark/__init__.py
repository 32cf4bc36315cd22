"""Spark jobs that build and analyse a state-by-year crop panel from messy exports.

Sub-packages:

- ``functions``: column expressions for cleaning names and parsing numbers and years.
- ``sources``: readers for the raw tables, the landing folder of delimited files,
  staged tables and CSV exports.
- ``operators``: reshaping, aggregation, quality checks and correlation tests.
- ``plans``: the end-to-end jobs (ingests, panel, analyses) and their entry points.
- ``streaming``: incremental versions that survive stops and restarts.
"""

__version__ = "0.1.0"
