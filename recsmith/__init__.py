"""recsmith: recommendation analytics as Spark DataFrame jobs.

Parsers turn raw rating, play, catalog and LIBSVM logs and nested review
documents into typed tables; operators build ids, splits, samples, factor
solves, top-N lists, ranking and regression metrics, curves and clusters; plans
compose them into the end-to-end jobs a data team runs; streaming holds the
incremental ingest jobs.
"""

__version__ = "0.1.0"
