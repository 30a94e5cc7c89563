"""Incremental jobs on Structured Streaming, exactly once across restarts.

Every job keeps its progress in a checkpoint folder. Sinks are written per
micro-batch into a folder named by the batch id with overwrite, so a batch
that Spark replays after a failure replaces its own earlier partial output
instead of adding to it; the engine replays a batch with exactly the same
input files (recorded in its offset log).

Sources are folders of Parquet files; new files are picked up as they arrive.
``pattern`` narrows which files of the folder, or which folders of part files in it,
belong to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.functions.keys import parse_day_date
from recsmith.session import output_path
from recsmith.sources import logs
from recsmith.sources.tables import HOTEL_REVIEWS_SCHEMA, LINE_SCHEMA


def _stream(spark: SparkSession, folder: str, schema: str, pattern: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}" if pattern else folder)


def _run(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True):
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def rating_stream_ingest(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    pattern: str | None = "rating_lines.parquet*",
    max_files: int | None = None,
) -> DataFrame:
    """Validate arriving rating-log files and append typed rows and quarantined lines.

    ``sf_dir`` is the folder the files arrive in. Output under ``out_dir``:
    ``batches/batch_id=N/status=valid|malformed`` plus the stream checkpoint.
    Restarting with the same ``out_dir`` resumes from recorded progress.
    Returns the target table: every valid row once.
    """
    base = output_path(spark, "rating_stream_ingest", out_dir)
    target = f"{base}/batches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = logs.parse_rating_lines(batch)
        typed = [c for c in tagged.columns if c not in ("line", "error")]
        out = tagged.select(
            *typed,
            F.when(F.col("error").isNotNull(), F.col("line")).alias("line"),
            "error",
            F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("malformed")).alias("status"),
        )
        out.write.mode("overwrite").partitionBy("status").parquet(f"{target}/batch_id={batch_id}")

    source = _stream(spark, sf_dir, LINE_SCHEMA, pattern, max_files)
    _run(source, handle, f"{base}/checkpoint", "rating_stream_ingest")
    schema = "user bigint, movie bigint, rating float, ts bigint, line string, error string, status string, batch_id int"
    written = _batches(spark, target, schema)
    return written.where(F.col("status") == "valid").select("user", "movie", "rating", "ts")


def rating_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed lines recorded by ``rating_stream_ingest`` under ``out_dir``."""
    written = spark.read.parquet(f"{out_dir}/batches")
    return written.where(F.col("status") == "malformed").select("line", "error")


def _latest_version(spark: SparkSession, folder: str, before: int, schema: str) -> DataFrame:
    """The newest committed table version strictly older than ``before`` (versions are batch ids).

    Versions are found from the file listing alone (no job); uncommitted
    output stays in hidden temporary folders and is not listed.
    """
    try:
        files = spark.read.schema(schema).parquet(folder).inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            files = []
        else:
            raise
    versions = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith("v=") and part[2:].isdigit():
                versions.add(int(part[2:]))
    older = [v for v in versions if v < before]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={max(older)}")


# Micro-batches between snapshots of the running totals.
SNAPSHOT_EVERY = 10


def _delta_batches(spark: SparkSession, folder: str, after: int, upto: int, schema: str) -> DataFrame:
    """Per-batch delta tables with after < batch_id <= upto, found from the file listing."""
    try:
        files = spark.read.schema(schema).parquet(folder).inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            files = []
        else:
            raise
    ids = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith("batch_id=") and part[9:].isdigit():
                ids.add(int(part[9:]))
    paths = [f"{folder}/batch_id={i}" for i in sorted(ids) if after < i <= upto]
    if not paths:
        return spark.createDataFrame([], schema)
    # basePath keeps batch_id as a column when single batch folders are read.
    return spark.read.option("basePath", folder).schema(schema).parquet(*paths)


def _current_totals(spark: SparkSession, base: str, upto: int, schema: str) -> DataFrame:
    """Latest snapshot before ``upto``, which may itself be unfinished after a crash, plus the deltas after it, summed per key."""
    snapshot = _latest_version(spark, f"{base}/snapshots", upto, schema)
    snap_files = snapshot.inputFiles()
    taken = -1
    for f in snap_files:
        for part in f.split("/"):
            if part.startswith("v=") and part[2:].isdigit():
                taken = int(part[2:])
    deltas = _delta_batches(spark, f"{base}/deltas", taken, upto, schema).select("user", "artist", "plays", "lines")
    return snapshot.unionByName(deltas).groupBy("user", "artist").agg(
        F.sum("plays").alias("plays"), F.sum("lines").cast("bigint").alias("lines")
    )


def play_stream_totals(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    pattern: str | None = "play_lines.parquet*",
    max_files: int | None = None,
) -> DataFrame:
    """Running plays and valid-line counts per (user, artist) from arriving play-log files.

    Each micro-batch is parsed once: malformed lines go to
    ``quarantine/batch_id=N`` and the batch's per-pair sums to
    ``deltas/batch_id=N``, so a batch writes only what it changed. Every
    ``SNAPSHOT_EVERY`` batches the deltas since the last snapshot are folded
    into ``snapshots/v=N``; the current totals are the latest snapshot plus
    the later deltas. Replaying batch N rewrites exactly its own folders, so
    no line is counted twice. Returns the current totals.
    """
    base = output_path(spark, "play_stream_totals", out_dir)
    schema = "user bigint, artist bigint, plays double, lines bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = logs.parse_play_lines(batch).persist()
        logs.malformed(tagged).write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
        sums = logs.valid(tagged).groupBy("user", "artist").agg(
            F.sum(F.col("count").cast("double")).alias("plays"), F.count(F.lit(1)).cast("bigint").alias("lines")
        )
        sums.write.mode("overwrite").parquet(f"{base}/deltas/batch_id={batch_id}")
        tagged.unpersist()
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            _current_totals(spark, base, batch_id, schema).write.mode("overwrite").parquet(
                f"{base}/snapshots/v={batch_id}"
            )

    source = _stream(spark, sf_dir, LINE_SCHEMA, pattern, max_files)
    _run(source, handle, f"{base}/checkpoint", "play_stream_totals")
    return _current_totals(spark, base, 1 << 62, schema)


def review_stream_hotel_counts(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    pattern: str | None = "hotel_reviews.parquet*",
    max_files: int | None = None,
) -> DataFrame:
    """Distinct reviews per (hotel, review month) from arriving review-dump files.

    A review id seen before is dropped however late its copy arrives (the ids
    are kept in the stream's state store; no watermark, so nothing is dropped
    for lateness). Month counts are a stateful streaming aggregation in
    update mode; each batch writes only its changed counts to
    ``changes/batch_id=N``, folded into ``snapshots/v=N`` every
    ``SNAPSHOT_EVERY`` batches; the current count of a key is its newest row.
    """
    base = output_path(spark, "review_stream_hotel_counts", out_dir)
    schema = "offering_id bigint, month date, n_reviews bigint"
    source = _stream(spark, sf_dir, HOTEL_REVIEWS_SCHEMA, pattern, max_files)
    once = source.select("id", "offering_id", "date").dropDuplicates(["id"])
    dated = once.select("offering_id", F.trunc(parse_day_date("date"), "month").alias("month")).where(
        F.col("month").isNotNull()
    )
    agg = dated.groupBy("offering_id", "month").agg(F.count(F.lit(1)).cast("bigint").alias("n_reviews"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        # Update mode hands over the new count of every changed (hotel, month); only those rows are written.
        changed.select("offering_id", "month", "n_reviews").write.mode("overwrite").parquet(
            f"{base}/changes/batch_id={batch_id}"
        )
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            _current_counts(spark, base, batch_id, schema).write.mode("overwrite").parquet(
                f"{base}/snapshots/v={batch_id}"
            )

    writer = (
        agg.writeStream.queryName("review_stream_hotel_counts")
        .outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    return _current_counts(spark, base, 1 << 62, schema)


def _current_counts(spark: SparkSession, base: str, upto: int, schema: str) -> DataFrame:
    """Latest count per (hotel, month): the newest change after the last snapshot, else the snapshot row."""
    snapshot = _latest_version(spark, f"{base}/snapshots", upto, schema)
    taken = -1
    for f in snapshot.inputFiles():
        for part in f.split("/"):
            if part.startswith("v=") and part[2:].isdigit():
                taken = int(part[2:])
    changes = _delta_batches(spark, f"{base}/changes", taken, upto, schema + ", batch_id int")
    rows = snapshot.withColumn("_order", F.lit(-1)).unionByName(
        changes.select("offering_id", "month", "n_reviews", F.col("batch_id").alias("_order"))
    )
    # A null offering_id is its own group; grouping keeps it as one key.
    return rows.groupBy("offering_id", "month").agg(F.max_by("n_reviews", "_order").alias("n_reviews"))
