"""lifeboat: survival classification of passenger manifests on Apache Spark.

The package turns raw passenger tables (or landed manifest CSV text) into
model features, fits and tunes binary classifiers with ``pyspark.ml``,
measures them, and scores new batches. Every step is a DataFrame
expression or a ``pyspark.ml`` stage, so the same code runs on a laptop
and on a cluster.

Sub-packages:

* ``functions``  column expressions (codes, titles, cabin counts, thresholds)
* ``operators``  table operators (imputation, features, splits, metrics)
* ``sources``    readers and writers (parquet tables, manifest CSV, sinks)
* ``models``     model recipes, tuning, the v1 GLM and model storage
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of ingest, scoring and metrics
"""

__version__ = "0.2.2"
