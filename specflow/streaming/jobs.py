"""Structured Streaming jobs over the point log and the upload log.

Every job reads its source as an append-only file stream, keeps its progress and
operator state in a checkpoint folder, and writes in a way that a replayed
micro-batch cannot duplicate:

* the canonical series uses Spark's file sink, whose commit log makes each batch's
  files visible exactly once; cross-batch repeats of a point are removed by a
  keyed ``dropDuplicates`` whose state is restored with the checkpoint;
* keyed aggregates (the upload registry, per-day counts) run in update mode and
  write each batch's changed keys to a folder named by the batch id with overwrite,
  so a replayed batch rewrites the same folder. The current table is the latest
  version of every key across those batch folders; :func:`latest_by_key` reads it.

``run_stream`` processes everything available and stops (``availableNow``), so the
same code serves a scheduled incremental job and a continuously running one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from specflow.operators.series import SERIES_COLUMNS, entity_files, valid_point
from specflow.session import scratch_path
from specflow.sources.tables import TABLE_SCHEMAS, read_table, require_tables

ID = "spectrum_id"
BATCH = "batch_id"


def _schema(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in TABLE_SCHEMAS[name].items())


def stream_path(path: str) -> str:
    """The file source wants a folder or a glob; a single local file becomes a glob naming only it."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader: DataStreamReader = spark.readStream.schema(_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_stream(writer, checkpoint: str, path: str | None = None) -> None:
    """Start ``writer`` with its checkpoint, process all available input, then stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()


# ---------------------------------------------------------------------------
# point log -> canonical series


def points_stream(points: DataFrame, train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(series, quarantine) streams from a point-log stream and static entity tables.

    Valid points are deduplicated on the raw triple across all batches (state kept
    in the checkpoint), then attached to their entity with a stream-static join.
    """
    files = entity_files(train, test)
    kept = (points.filter(valid_point()).dropDuplicates(["spectrum_filename", "wl", "intensity"])
            .join(files, "spectrum_filename")
            .select(ID, "role", F.col("wl").alias("x"), F.col("intensity").alias("y")))
    known = files.select("spectrum_filename", F.lit(True).alias("_known"))
    reason = (F.when(F.col("wl").isNull() | F.col("intensity").isNull(), F.lit("null_value"))
              .when(F.isnan("wl") | F.isnan("intensity"), F.lit("nan_value"))
              .when(F.col("_known").isNull(), F.lit("unknown_file")))
    dropped = (points.join(known, "spectrum_filename", "left").withColumn("reason", reason)
               .filter(F.col("reason").isNotNull()).select("spectrum_filename", "wl", "intensity", "reason"))
    return kept, dropped


def ingest_points_stream(spark: SparkSession, source: str, train: DataFrame, test: DataFrame, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the point-log ingestion into ``out/series`` and ``out/quarantine``
    and return the series table as stored."""
    kept, dropped = points_stream(read_stream(spark, source, "spec_points", max_files_per_trigger), train, test)
    run_stream(kept.writeStream.format("parquet").partitionBy("role").outputMode("append"),
               f"{out}/_checkpoints/series", f"{out}/series")
    run_stream(dropped.writeStream.format("parquet").outputMode("append"),
               f"{out}/_checkpoints/quarantine", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/series").select(*SERIES_COLUMNS)


def points_stream_ingest(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The canonical series maintained from the point log read as a stream."""
    require_tables(folder, ["spec_train", "spec_test"])
    tr, te = read_table(spark, folder, "spec_train"), read_table(spark, folder, "spec_test")
    return ingest_points_stream(spark, source or f"{folder.rstrip('/')}/spec_points.parquet", tr, te,
                                out or scratch_path(spark, "points-stream"), max_files_per_trigger)


# ---------------------------------------------------------------------------
# keyed aggregates written per batch and read as the latest version per key


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch carries the same id and rewrites the same folder
        batch.withColumn(BATCH, F.lit(int(batch_id))).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def latest_by_key(spark: SparkSession, path: str, keys, columns) -> DataFrame:
    """Current table: per key, the row written by the latest batch."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


REGISTRY_COLUMNS = ["attempts", "last_upload", "last_ok_upload", "n_bytes"]


def registry_updates(uploads: DataFrame) -> DataFrame:
    """Per file: distinct attempts, last upload, last intact upload and its size.

    Repeated deliveries of one (file, attempt) are dropped first (state kept in the
    checkpoint); the latest event is decided by uploaded_at, not arrival order.
    """
    ok = F.col("checksum_ok")
    return (uploads.dropDuplicates(["spectrum_filename", "attempt"]).groupBy("spectrum_filename").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.max("uploaded_at").alias("last_upload"),
        F.max(F.when(ok, F.col("uploaded_at"))).alias("last_ok_upload"),
        F.max_by(F.when(ok, F.col("n_bytes")), F.when(ok, F.struct("uploaded_at", "attempt", "n_bytes"))).alias("n_bytes")))


def upload_registry_stream(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state of every uploaded file, upserted batch by batch from the upload log."""
    target = out or scratch_path(spark, "upload-registry")
    uploads = read_stream(spark, source or f"{folder.rstrip('/')}/spectrum_files.parquet", "spectrum_files",
                          max_files_per_trigger)
    run_stream(registry_updates(uploads).writeStream.outputMode("update").foreachBatch(_batch_writer(f"{target}/log")),
               f"{target}/_checkpoint")
    return latest_by_key(spark, f"{target}/log", ["spectrum_filename"], REGISTRY_COLUMNS)


LATE_LIMIT = "5 days"


def daily_file_counts(uploads: DataFrame, late: str = LATE_LIMIT) -> DataFrame:
    """Per calendar day of uploaded_at and file: uploads, failed checksums and bytes.

    The calendar day comes from the zone-less uploaded_at itself, so no time zone
    shifts it. Watermarks need a zoned timestamp, so a cast copy drives the
    watermark and a one-day window whose only job is to let the state of a day be
    dropped once the newest event is ``late`` past it; the window start is kept in
    the key, so a day never merges rows from two windows.
    """
    return (uploads.withColumn("_event", F.col("uploaded_at").cast("timestamp"))
            .withWatermark("_event", late)
            .groupBy(F.window("_event", "1 day").alias("w"), F.to_date("uploaded_at").alias("day"), "spectrum_filename")
            .agg(F.count(F.lit(1)).alias("uploads"), F.count(F.when(~F.col("checksum_ok"), 1)).alias("failed"),
                 F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"))
            .select(F.col("w.start").alias("window_start"), "day", "spectrum_filename", "uploads", "failed", "bytes"))


def daily_upload_stream(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day: uploads, failed checksums, distinct files and bytes, late events included."""
    target = out or scratch_path(spark, "daily-uploads")
    uploads = read_stream(spark, source or f"{folder.rstrip('/')}/spectrum_files.parquet", "spectrum_files",
                          max_files_per_trigger)
    run_stream(daily_file_counts(uploads).writeStream.outputMode("update").foreachBatch(_batch_writer(f"{target}/log")),
               f"{target}/_checkpoint")
    per_file = latest_by_key(spark, f"{target}/log", ["window_start", "day", "spectrum_filename"],
                             ["uploads", "failed", "bytes"])
    per_day_file = per_file.groupBy("day", "spectrum_filename").agg(
        F.sum("uploads").alias("uploads"), F.sum("failed").alias("failed"), F.sum("bytes").alias("bytes"))
    return per_day_file.groupBy("day").agg(F.sum("uploads").alias("uploads"), F.sum("failed").alias("failed"),
                                           F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


# Reference SQL (DuckDB, input tables registered as views under their names).

UPLOAD_REGISTRY_SQL = """
WITH d AS (SELECT DISTINCT ON (spectrum_filename, attempt) * FROM spectrum_files)
SELECT spectrum_filename, count(*)::INT AS attempts, max(uploaded_at) AS last_upload,
       max(CASE WHEN checksum_ok THEN uploaded_at END) AS last_ok_upload,
       arg_max(n_bytes, (uploaded_at, attempt, n_bytes)) FILTER (WHERE checksum_ok) AS n_bytes
FROM d GROUP BY spectrum_filename"""

DAILY_UPLOADS_SQL = """
SELECT CAST(uploaded_at AS DATE) AS day, count(*) AS uploads, count(*) FILTER (WHERE NOT checksum_ok) AS failed,
       count(DISTINCT spectrum_filename) AS files, coalesce(sum(n_bytes), 0)::BIGINT AS bytes
FROM spectrum_files GROUP BY 1"""
