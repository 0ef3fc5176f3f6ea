"""starloom: Spark-native batch and streaming jobs over survey catalogs delivered as text.

A survey release lands as folders of headerless delimited text files: a wide object
catalog, a narrow object export, forced photometry and a folder of source tables.
Every job here is a DataFrame plan over those lines (one row per text line, tagged
with its file and landing time), so Catalyst prunes, pushes down and fuses the work
and the same code runs on a laptop and on a large cluster.

Subpackages:
  sources    read line tables, raw text folders and the landed-file list
  sinks      write text lines and tables safely
  functions  column expressions: positional fields, number rules, sky geometry, photometry
  operators  reusable plan pieces: line validity rules, sky-cell joins, latest-wins
             selection, sky cell joins, connected components, periodograms
  plans      the batch jobs and queries, one function per query taking (spark, tables_dir)
  streaming  Structured Streaming versions of the landing jobs
"""
