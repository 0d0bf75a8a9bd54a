"""Spark analytics for daily process data of wastewater treatment plants.

The package turns uploaded plant workbooks (as cell rows), an instrument feed,
a weather archive and a live weather feed into one audited table per plant and
day, and builds water-quality profiles, regime clusters, forecasts, outlier
scores, decision-tree models, what-if scoring and set-point search on top of it.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is partitioned across executors.  Sub-packages:

* ``sources``   - table readers and writers (parquet tables, workbooks, CSV, history)
* ``functions`` - column expressions (parsing, numeric coercion, labels, ratios)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs composed from operators
* ``streaming`` - Structured Streaming forms of the incremental jobs
"""

__all__ = ["defaults"]
