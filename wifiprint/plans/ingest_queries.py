"""Named queries of the client-feed ingest over a table folder.

The input is the ``client_lines`` table: one row per delivered line with its
file path and 1-based line number.  Decoding queries look at every line;
ingest queries read only allow-listed folders and file names, as the daily
job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.config import DEFAULT_ZONE
from wifiprint.functions.numbers import strip_ws
from wifiprint.operators import client_log as cl
from wifiprint.operators import tagged_log as tl
from wifiprint.plans import ingest
from wifiprint.sources.raw_logs import delivery_day, delivery_folder, raw_log_scan as _raw_log_scan, selected
from wifiprint.sources.tables import Tables, run_dir


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).client_lines()


def raw_log_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of allow-listed folders and ``context_`` files, every delivery day."""
    return _raw_log_scan(_lines(spark, sf_dir))


def log_tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line split into its pipe-separated tokens."""
    return cl.log_tokenize(_lines(spark, sf_dir)).select("file_path", "line_no", "tokens", "n_tokens")


def log_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line with its first reject reason, or NULL when valid."""
    return cl.log_validate(_lines(spark, sf_dir))


def log_reject_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines of the ingested files, written partitioned by reason."""
    checked = cl.validated(_raw_log_scan(_lines(spark, sf_dir)))
    rejects = checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason", "line")
    path = f"{run_dir(spark, 'rejects')}/client"
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select("file_path", "line_no", "reason", "line")


def log_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.log_header(_lines(spark, sf_dir))


def log_wifi(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.log_wifi(_lines(spark, sf_dir))


def log_bluetooth(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.log_bluetooth(_lines(spark, sf_dir))


def log_magnetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.log_magnetic(_lines(spark, sf_dir))


def log_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.log_cell(_lines(spark, sf_dir))


def log_cell2(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.log_cell2(_lines(spark, sf_dir))


def log_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.log_extension(_lines(spark, sf_dir))


def collect_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cl.collect_date(_lines(spark, sf_dir), DEFAULT_ZONE)


def client_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every delivery day into a new scan table; one row per accepted line."""
    root = run_dir(spark, "client_ingest")
    return ingest.client_log_ingest(_lines(spark, sf_dir), f"{root}/scans", f"{root}/rejects")


def client_log_reingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all days twice into the same table, as a restart would, and count
    the stored rows per (collect_dt, collecttype)."""
    root = run_dir(spark, "client_reingest")
    lines = _lines(spark, sf_dir)
    for _ in range(2):
        ingest.client_log_ingest(lines, f"{root}/scans", f"{root}/rejects")
    return (
        ingest.read_scan_table(spark, f"{root}/scans")
        .groupBy("collect_dt", "collecttype")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def ingest_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivered file: day, folder, whether it is ingested, and line counts."""
    checked = cl.validated(_lines(spark, sf_dir))
    path = F.col("file_path")
    return checked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_if(strip_ws("line") == "").alias("n_blank"),
    ).select(
        "file_path", delivery_day(path).alias("day"), delivery_folder(path).alias("folder"),
        selected(path).alias("selected"), "n_lines", "n_valid", "n_rejected", "n_blank",
    )


def file_lateness(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per ingested file: its delivery day, stored lines, those of earlier collection days, and
    the most days one of them is late.  A line without a collection date counts as stored only."""
    checked = cl.validated(_raw_log_scan(lines))
    stored = F.col("reason").isNull()
    day = delivery_day(F.col("file_path")).cast("date")
    late = F.date_diff(day, F.when(stored, cl.decoded_columns(zone)["collect_dt"]))
    return checked.select("file_path", day.alias("day"), stored.alias("stored"), late.alias("late")).groupBy(
        "file_path", "day"
    ).agg(
        F.count_if("stored").alias("n_stored"),
        F.count_if(F.col("late") > 0).alias("n_earlier"),
        F.greatest(F.coalesce(F.max("late"), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def client_file_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How late the lines of each delivered file are, to tune the rebuild window."""
    return file_lateness(_lines(spark, sf_dir))


# --- tagged feed -----------------------------------------------------------------

def _tagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).tagged_lines()


def tagged_log_assemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per scan emitted by a well-formed tagged-feed block."""
    return tl.tagged_log_assemble(_tagged(spark, sf_dir))


def tagged_log_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assembled tagged scans mapped onto scan-table columns."""
    return tl.tagged_log_normalize(tl.tagged_log_assemble(_tagged(spark, sf_dir)), DEFAULT_ZONE)


def tagged_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every tagged-feed file into a new scan table; one row per stored scan."""
    root = run_dir(spark, "tagged_ingest")
    return ingest.tagged_log_ingest(_tagged(spark, sf_dir), f"{root}/scans", f"{root}/rejects")


def tagged_reject_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orphan lines and malformed blocks, written partitioned by reason and read back."""
    rejects = tl.tagged_rejects(_tagged(spark, sf_dir))
    path = f"{run_dir(spark, 'rejects')}/tagged"
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select(*tl.REJECT_COLUMNS)
