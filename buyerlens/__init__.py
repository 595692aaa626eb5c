"""buyerlens: customer purchase and review analytics on Apache Spark.

The library turns raw purchase lines and free-text movie reviews into
per-customer behaviour metrics, text features, validation reports and
published tables.  Every transformation is a DataFrame function, so
Catalyst plans the whole job and the work spreads across the cluster.

Subpackages:

* ``sources``    readers and writers: Parquet inputs, CSV, JDBC, catalog tables
* ``functions``  column expressions: tokenizer, stop words, typing rules
* ``operators``  DataFrame-to-DataFrame steps: metrics, reports, TF-IDF, labels
* ``plans``      the jobs a user runs: review job, purchase job, daily refresh
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
