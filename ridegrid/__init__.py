"""ridegrid: taxi trip enrichment jobs written as Spark DataFrame operators.

The package turns raw monthly taxi trip files, a zone lookup and stored hourly
weather feed responses into one analysis-ready table: coded columns become
labels, pickup and drop-off zones are attached, and each trip gets the weather
reading of the hour nearest its pickup.  Results are merged into a Parquet
dataset that stays distinct and readable across reloads.

Subpackages
-----------
functions   column expressions (decoding, wall-clock times, URLs, dates)
operators   DataFrame -> DataFrame steps (zones, weather, enrichment, links)
sources     scans and parallel ingest of files and feed responses
sinks       de-duplicating Parquet dataset writes with a staged swap
plans       end-to-end jobs: extract, enrich and load for a date range
streaming   the same enrichment as Structured Streaming queries
"""

__version__ = "0.1.0"
