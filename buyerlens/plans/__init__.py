"""The jobs and reports a user runs, each over a folder of input tables.

Every public function here takes ``(spark, source_dir)``: ``source_dir`` holds
the input tables as Parquet datasets named after the table (see
:mod:`buyerlens.sources.tables`).  Each returns a DataFrame; jobs that publish
tables write them first and return what they published.
"""
