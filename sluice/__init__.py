"""sluice: ingest, clean and publish messy web and export data with Spark.

The package is organised by role:

- ``sluice.functions``: column expressions (``Column -> Column``) for the cleaning rules.
- ``sluice.sources``: readers that turn raw inputs (delimited lines, packed records, JSON
  bodies, HTML pages, URLs) into typed DataFrames.
- ``sluice.operators``: table operators (``DataFrame -> DataFrame``) such as gapless row
  numbering, latest-record selection, connected components and report rendering.
- ``sluice.sinks``: writers for CSV, partitioned Parquet, JSON Lines and HTML pages.
- ``sluice.plans``: the pipelines built from the pieces above, plus one job function per
  published result that reads the input tables from a folder.
- ``sluice.streaming``: continuous and file-by-file incremental versions of the pipelines.

Everything is expressed with the DataFrame API so Catalyst can prune, push down and
generate code; Python runs inside tasks only for HTML parsing, URL fetching and
caller-supplied functions.
"""

__version__ = "0.1.0"
