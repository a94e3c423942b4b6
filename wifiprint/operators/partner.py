"""The partner feed: scans delivered as CSV rows with packed Wi-Fi text.

Rows map onto the good-scan shape with feed type 60.  They carry a trusted
position and no fix-quality fields, so they bypass the build window and the
quality filter and join the client scans just before area assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiprint.functions.geo import point_of
from wifiprint.schema import GOOD_SCAN_FIELDS, WIFI_ARRAY

PARTNER_TYPE = "60"
# Column order of the headerless partner file.
PARTNER_COLUMNS = [
    "addr_lv1", "addr_lv2", "addr_lv3", "log_type", "ts_local", "os_type", "os_ver", "device", "pid",
    "name", "cid", "complex_name", "floor", "addr", "lat", "lng", "scanned_wifi_string",
    "connected_wifi_string", "dt",
]
PARTNER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PARTNER_COLUMNS])
PARTNER_DELIMITER = "\u0001"
LOCAL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_partner_files(spark: SparkSession, path: str) -> DataFrame:
    """The headerless U+0001-delimited partner files, every column a string."""
    return (
        spark.read.schema(PARTNER_SCHEMA)
        .option("sep", PARTNER_DELIMITER)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _pieces(packed: Column) -> Column:
    return F.split(packed, "\t", -1)


def partner_wifiinfo(packed: Column) -> Column:
    """Tab-separated ``mac,ssid,rssi,channel`` entries as AP structs, in order;
    entries that do not split into exactly four parts are dropped."""
    parts = F.filter(F.transform(_pieces(packed), lambda p: F.split(p, ",", -1)), lambda a: F.size(a) == 4)
    entries = F.transform(parts, lambda a: F.struct(
        F.get(a, 0).alias("apMACAddress"),
        F.get(a, 2).alias("apSignalStrength"),
        F.lit(None).cast("string").alias("bandWidth"),
        F.lit(None).cast("string").alias("rtt"),
        F.get(a, 1).alias("apSSID"),
        F.get(a, 3).alias("channel"),
    ))
    return F.coalesce(entries, F.array().cast(WIFI_ARRAY))


def partner_wifiinfocnt(packed: Column) -> Column:
    """Number of tab pieces, dropped ones included, as text; '0' for NULL."""
    return F.coalesce(F.size(_pieces(packed)).cast("string"), F.lit("0"))


def partner_wifi(rows: DataFrame) -> DataFrame:
    s = F.col("scanned_wifi_string")
    return rows.select(
        "pid", "ts_local", partner_wifiinfocnt(s).alias("wifiinfocnt"), partner_wifiinfo(s).alias("wifiinfo")
    )


def partner_feed_ingest(rows: DataFrame) -> DataFrame:
    """Partner rows in the good-scan shape (collecttype 60, outdoor context)."""
    ts = F.col("ts_local")
    day = F.substring(ts, 1, 10)
    s = F.col("scanned_wifi_string")
    return rows.select(
        F.when(day.rlike(LOCAL_DATE_PATTERN), F.try_to_date(day, "yyyy-MM-dd")).alias("collect_dt"),
        ts.alias("collecttime"),
        F.col("device").alias("msmodel"),
        F.lit("2").alias("in_out_none"),
        F.lit(PARTNER_TYPE).alias("collecttype"),
        point_of("lng", "lat").alias("gt_point"),
        F.col("lat").alias("gt_latitude"),
        F.col("lng").alias("gt_longitude"),
        partner_wifiinfocnt(s).alias("wifiinfocnt"),
        partner_wifiinfo(s).alias("wifiinfo"),
    )


def source_union(good: DataFrame, partner: DataFrame) -> DataFrame:
    """Good client scans and partner scans by column name; columns the partner
    feed lacks are NULL."""
    return good.select(*GOOD_SCAN_FIELDS).unionByName(partner, allowMissingColumns=True).select(*GOOD_SCAN_FIELDS)
