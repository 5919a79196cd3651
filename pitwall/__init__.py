"""pitwall: a PySpark lakehouse for competition results.

Dated feed deliveries (CSV, JSON or Parquet) become typed, partitioned
Parquet tables; marts, standings, dominance rankings and lap analytics are
built from them with the DataFrame API; row changes keep a queryable
history; Structured Streaming loads new deliveries as they land.

Subpackages:

* ``sources``    feed specifications and readers for delivered data
* ``sinks``      table writers, partition replacement, catalog tables, views
* ``functions``  column expressions (time texts, names, timestamps)
* ``operators``  DataFrame -> DataFrame building blocks (state, rankings,
                 changes, history, lap analytics, data quality, models)
* ``plans``      the jobs and reports over a folder of delivered feeds
* ``streaming``  streaming loads, weekly delivery windows, audits
"""

__version__ = "0.1.0"
