"""Streaming jobs: continuous ingest of both feeds and live per-area counts.

Ingest streams read landed files and hand each micro-batch to the same
decoding as the daily batch jobs (``foreachBatch``).  Every micro-batch
writes its own ``batch`` partition with dynamic partition overwrite, so a
micro-batch replayed after a failure replaces what its first attempt wrote:
together with the checkpointed file log, no file is lost or stored twice.

Live counts are native streaming aggregations whose state lives in the
checkpoint.  In update mode each micro-batch emits only the keys it changed;
those rows are stored per micro-batch, and the current value of a key is its
row from the latest micro-batch that touched it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wifiprint.config import DEFAULT_BOX_TYPES, DEFAULT_ZONE, BuildParams
from wifiprint.operators import client_log as cl
from wifiprint.operators import tagged_log as tl
from wifiprint.operators.access_points import ssid_blocklist_filter, wifi_explode
from wifiprint.operators.areas import assign_areas
from wifiprint.operators.quality import gt_point_project, passes_quality
from wifiprint.plans import ingest
from wifiprint.sources.raw_logs import lines_of_text_files, raw_log_scan

LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
EPOCH_SECONDS_PATTERN = r"^[0-9]{10}\z"
# Landed files are taken up to this size at a time. Every micro-batch plans its work, commits its state and writes its own
# partitions, so with few files in each, a backlog takes as long as its number of files.
BYTES_PER_TRIGGER = 1 << 30


# --- sources -----------------------------------------------------------------------

def lines_stream(spark: SparkSession, landing: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Landed Parquet files of feed lines ``(file_path, line_no, line)``; each
    landed file holds whole feed files."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing)
    )


def text_lines_stream(spark: SparkSession, root: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Raw feed text files landing under ``root/inbox/<day>/<folder>/``, each
    read whole and numbered by line."""
    files = (
        spark.readStream.format("text").option("wholetext", True)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .load(f"{root.rstrip('/')}/inbox/*/*/")
        .select("value", "_metadata")
    )
    return lines_of_text_files(files, root)


def scans_stream(
    spark: SparkSession, landing: str, schema: T.StructType, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Landed Parquet files of scan-table rows."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(landing)


def _batch_label(feed: str, batch_id: int) -> str:
    return f"{feed}-stream-{batch_id:012d}"


def _overwrite_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions).parquet(path)
    )


# --- ingest streams ---------------------------------------------------------------

def client_log_stream_ingest(
    lines: DataFrame, table: str, rejects: str, summary: str, checkpoint: str,
    zone: str = DEFAULT_ZONE, available_now: bool = True,
) -> StreamingQuery:
    """Decode landed client-feed lines as they arrive: accepted scans to
    ``table``, rejected lines to ``rejects`` and one summary row per accepted
    line to ``summary``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        label = _batch_label("client", batch_id)
        checked = cl.validated(raw_log_scan(batch)).withColumn("batch", F.lit(label))
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            decoded = cl.decode(checked.where(F.col("reason").isNull()), zone, keep=["batch", *cl.SUMMARY_LAYOUT])
            ingest.write_scans(decoded.drop(*cl.SUMMARY_LAYOUT), table, [label])
            ingest.write_rejects(
                checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "batch", "reason"),
                rejects, [label],
            )
            _overwrite_batch(cl.ingest_summary(decoded).withColumn("batch", F.lit(label)), summary, ["batch"])
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def tagged_log_stream_ingest(
    lines: DataFrame, table: str, rejects: str, summary: str, checkpoint: str,
    zone: str = DEFAULT_ZONE, available_now: bool = True,
) -> StreamingQuery:
    """Fold landed tagged-feed files as they arrive.  A micro-batch holds whole
    files and blocks never span files, so each batch is folded on its own."""

    def each(batch: DataFrame, batch_id: int) -> None:
        label = _batch_label("tagged", batch_id)
        normalized = tl.tagged_log_normalize(tl.tagged_log_assemble(batch), zone).withColumn("batch", F.lit(label))
        normalized = normalized.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ingest.write_scans(ingest.as_scan_rows(normalized), table, [label])
            _overwrite_batch(tl.tagged_rejects(batch).withColumn("batch", F.lit(label)), rejects, ["batch", "reason"])
            _overwrite_batch(
                normalized.select(*ingest.TAGGED_SUMMARY_BASE, F.size("wifiinfo").alias("n_wifi"),
                                  F.size("magnetic_info").alias("n_mag"), "batch"),
                summary, ["batch"],
            )
        finally:
            normalized.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- live counts ------------------------------------------------------------------

def _area_scans(scans: DataFrame, boxes: DataFrame, polygons: DataFrame, params: BuildParams) -> DataFrame:
    good = gt_point_project(scans.where(passes_quality(params.quality)))
    return assign_areas(
        good, boxes, polygons, box_types=DEFAULT_BOX_TYPES, polygon_types=None, cell=params.area_join_cell,
    )


def _store_updates(updates: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    writer = updates.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that updated it."""
    stored = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return stored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", "batch_id")


def area_hourly_scans_stream(
    scans: DataFrame, boxes: DataFrame, polygons: DataFrame, out: str, checkpoint: str,
    params: BuildParams = BuildParams(), late_limit: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running scan counts per (area, collection hour, device) of trustworthy
    scans.  Counting by device keeps the state distributed (no set of devices
    per area); :func:`area_hourly_counts` sums them per area and hour.  With
    ``late_limit`` (e.g. '10 days') state older than that behind the newest
    collection hour is dropped."""
    rows = _area_scans(scans.where(F.col("collecttime").rlike(EPOCH_SECONDS_PATTERN)), boxes, polygons, params)
    rows = rows.withColumn(
        "hour_start", F.timestamp_seconds(F.floor(F.col("collecttime").cast("long") / 3600) * 3600)
    )
    if late_limit:
        rows = rows.withWatermark("hour_start", late_limit)
    counts = rows.groupBy("area_id", "hour_start", "android_id").agg(F.count(F.lit(1)).alias("n"))
    return _store_updates(counts, out, checkpoint, available_now)


def area_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    per_device = latest_rows(spark, out, ["area_id", "hour_start", "android_id"])
    return per_device.groupBy("area_id", "hour_start").agg(
        F.sum("n").cast("long").alias("n_scans"), F.count(F.lit(1)).alias("n_devices")
    )


def ap_support_stream(
    scans: DataFrame, boxes: DataFrame, polygons: DataFrame, keywords: list[str], out: str, checkpoint: str,
    params: BuildParams = BuildParams(), available_now: bool = True,
) -> StreamingQuery:
    """Running observation counts and first and last day per (area, MAC, SSID)."""
    obs = ssid_blocklist_filter(wifi_explode(_area_scans(scans, boxes, polygons, params)), keywords)
    counts = obs.groupBy("area_id", "apMACAddress", "apSSID").agg(
        F.count(F.lit(1)).alias("total"), F.min("collect_dt").alias("first_dt"), F.max("collect_dt").alias("last_dt"),
    )
    return _store_updates(counts, out, checkpoint, available_now)


def ap_support(spark: SparkSession, out: str, min_support: int = 10) -> DataFrame:
    rows = latest_rows(spark, out, ["area_id", "apMACAddress", "apSSID"])
    return rows.select(
        "area_id", "apMACAddress", "apSSID", "total", "first_dt", "last_dt",
        (F.col("total") >= min_support).alias("supported"),
    )
