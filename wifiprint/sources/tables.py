"""Named input tables of one data folder, and the shared work folder.

A data folder holds one Parquet table per name (``wifi_scans.parquet``,
``client_lines.parquet``, ...).  Jobs that must write (stage tables, exports,
ingest targets) write under the shared folder the cluster names in
``spark.checkpoint.dir``; a fresh sub-folder is taken per run so concurrent or
repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wifiprint.schema import STORED_SCAN_SCHEMA

TABLE_NAMES = (
    "wifi_scans", "client_lines", "tagged_lines", "partner_rows",
    "area_boxes", "area_polygons", "ssid_keywords",
)


class Tables:
    """Reader for the named tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def wifi_scans(self) -> DataFrame:
        # Declared schema: partition discovery or a narrower file never changes types.
        return self.spark.read.schema(STORED_SCAN_SCHEMA).parquet(self.path("wifi_scans"))

    def client_lines(self) -> DataFrame:
        return self.read("client_lines")

    def tagged_lines(self) -> DataFrame:
        return self.read("tagged_lines")

    def partner_rows(self) -> DataFrame:
        return self.read("partner_rows")

    def area_boxes(self) -> DataFrame:
        return self.read("area_boxes")

    def area_polygons(self) -> DataFrame:
        return self.read("area_polygons")

    def ssid_keywords(self) -> DataFrame:
        return self.read("ssid_keywords")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write stage tables need a shared folder"
        )
    return conf.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/wifiprint/{job}/{uuid.uuid4().hex}"


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds a completed Spark write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{folder.rstrip('/')}/_SUCCESS").schema
        return True
    except AnalysisException:
        return False
