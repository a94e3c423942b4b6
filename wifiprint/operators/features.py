"""Stage 5: dense ids, survey points, the train/validation split and the sparse
RSSI matrix.

Ids are ranked over the distinct keys only (points, APs), never over the
observation rows, and joined back on the key.  The point key can contain
NULLs; it is carried as one struct column, whose equality treats NULL fields
as equal, so the join back is an ordinary equi-join.

An area can hold a large share of all points, so no window sorts an area in one
task: :func:`wifiprint.functions.running.running_totals` spreads each area over
range partitions.  It stores its input, so pass stored observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiprint.config import BuildParams
from wifiprint.functions.numbers import decimal_of, double_of, truncated
from wifiprint.functions.running import running_totals

# Typed point-key fields, in ranking order.
KEY_TYPES: list[tuple[str, T.DataType]] = [
    ("gt_latitude", T.DecimalType(16, 12)),
    ("gt_longitude", T.DecimalType(16, 12)),
    ("gt_accuracy", T.DoubleType()),
    ("collecttime", T.LongType()),
    ("gt_numsat", T.DoubleType()),
    ("airpress", T.DoubleType()),
    ("wifiinfocnt", T.IntegerType()),
    ("in_out_none", T.IntegerType()),
    ("wificonnApMac", T.StringType()),
]

POINT_COLUMNS = [
    "area_id", "tp_id", "gt_latitude", "gt_longitude", "gt_accuracy", "collecttime",
    "gt_numsat", "airpress", "wifiinfocnt", "in_out_none", "wificonnssid",
    "wificonnApMac", "collecttype", "msmodel",
]


def _typed_key_field(name: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.col(name)
    if isinstance(dtype, T.DecimalType):
        return decimal_of(name, dtype.precision, dtype.scale)
    if isinstance(dtype, T.DoubleType):
        return double_of(name)
    # Integers: the number itself when it is whole; a fraction is not truncated.
    d = decimal_of(name)
    return F.when(d == F.floor(d), d.try_cast(dtype))


def point_key() -> Column:
    """The survey-point key of a raw observation row, as a struct."""
    return F.struct(*[_typed_key_field(n, t).alias(n) for n, t in KEY_TYPES])


def feature_cast(obs: DataFrame) -> DataFrame:
    """Accuracy, satellites and AP count to int, pressure to bigint, each truncated
    toward zero; unreadable or out-of-range text gives NULL."""
    return obs.withColumns({
        "gt_accuracy": truncated("gt_accuracy", T.IntegerType()),
        "gt_numsat": truncated("gt_numsat", T.IntegerType()),
        "wifiinfocnt": truncated("wifiinfocnt", T.IntegerType()),
        "airpress": truncated("airpress", T.LongType()),
    })


def keyed_features(stationary: DataFrame) -> DataFrame:
    """Stationary observations with their point key and typed features. A key that was made with the scans is kept."""
    return feature_cast(stationary if "pk" in stationary.columns else stationary.withColumn("pk", point_key()))


def _key_order() -> list[Column]:
    return [F.col(f"pk.{n}").asc_nulls_first() for n, _ in KEY_TYPES]


def survey_points(keyed: DataFrame) -> DataFrame:
    """One row per (area, distinct point key) with its dense ``tp_id``.

    Fields outside the key (SSID, feed, model, text code) come from one row of
    the point, the least in value order, so a point never yields two rows.
    """
    rest = [
        "in_out_none", "wificonnssid", "collecttype", "msmodel",
        "gt_accuracy", "gt_numsat", "airpress", "wifiinfocnt",
    ]
    # Spark sorts rows to find the least struct. A scan's many observations are equal here, so hashing leaves one to sort.
    # Their count is kept up to the stored table; without it, Spark would drop the first grouping as superfluous.
    scans = keyed.groupBy("area_id", "pk", *rest).agg(F.count(F.lit(1)).alias("n_obs"))
    pts = scans.groupBy("area_id", "pk").agg(F.min(F.struct(*rest)).alias("a"), F.sum("n_obs").alias("n_obs"))
    return running_totals(pts, ["area_id"], _key_order(), {"tp_id": F.lit(1)}).select(
        "area_id",
        F.col("tp_id").cast("int").alias("tp_id"),
        "pk",
        F.col("pk.gt_latitude").alias("gt_latitude"),
        F.col("pk.gt_longitude").alias("gt_longitude"),
        F.col("a.gt_accuracy").alias("gt_accuracy"),
        F.col("pk.collecttime").alias("collecttime"),
        F.col("a.gt_numsat").alias("gt_numsat"),
        F.col("a.airpress").alias("airpress"),
        F.col("a.wifiinfocnt").alias("wifiinfocnt"),
        F.col("a.in_out_none").alias("in_out_none"),
        F.col("a.wificonnssid").alias("wificonnssid"),
        F.col("pk.wificonnApMac").alias("wificonnApMac"),
        F.col("a.collecttype").alias("collecttype"),
        F.col("a.msmodel").alias("msmodel"),
    )


def train_validation_split(points: DataFrame, seed: int = 42, ratio: float = 0.8) -> DataFrame:
    """Adds ``split``: within each area points are ordered by
    md5('<seed>:<area_id>:<tp_id>') then tp_id; position r of n is 'validation'
    when r / n >= ratio.  Deterministic for any partitioning or rerun."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("area_id"), F.col("tp_id").cast("string")))
    ranked = running_totals(points, ["area_id"], [h, F.col("tp_id")], {"_place": F.lit(1)})
    sizes = ranked.groupBy("area_id").agg(F.max("_place").alias("_size"))
    return ranked.join(sizes, "area_id").select(
        *points.columns,
        F.when(F.col("_place") / F.col("_size") >= F.lit(ratio), "validation").otherwise("train").alias("split"),
    )


def split_reindex(split_points: DataFrame) -> DataFrame:
    """Adds ``new_tp_id``: dense rank of tp_id within (area, split), from 1."""
    is_train = F.col("split") == "train"
    counted = running_totals(split_points, ["area_id"], [F.col("tp_id")], {"_train": is_train.cast("int")})
    # tp_id is dense, so the points up to this one that are not in train are in validation.
    rank = F.when(is_train, F.col("_train")).otherwise(F.col("tp_id") - F.col("_train"))
    return counted.select(*split_points.columns, rank.cast("int").alias("new_tp_id"))


def ap_table(stationary: DataFrame) -> DataFrame:
    """Per (area, MAC): dense ``ap_id`` in binary MAC order, and the greatest SSID
    and bandwidth (each independently, NULLs ignored)."""
    # The greatest text is found by sorting too, so only distinct names are compared, again with their count.
    names = stationary.groupBy("area_id", "apMACAddress", "apSSID", "bandWidth").agg(F.count(F.lit(1)).alias("n_obs"))
    per_ap = names.groupBy("area_id", "apMACAddress").agg(
        F.max("apSSID").alias("apSSID"), F.max("bandWidth").alias("bandWidth"), F.sum("n_obs").alias("n_obs")
    )
    return running_totals(per_ap, ["area_id"], [F.col("apMACAddress")], {"ap_id": F.lit(1)}).select(
        "area_id", F.col("ap_id").cast("int").alias("ap_id"), "apMACAddress", "apSSID", "bandWidth"
    )


def rssi_rows(keyed: DataFrame, points: DataFrame, aps: DataFrame) -> DataFrame:
    """One row per observation: its point's split and ``new_tp_id`` and its
    ``ap_id``; repeated MACs and repeated scans stay repeated."""
    p = points.select("area_id", "pk", "tp_id", "split", "new_tp_id")
    a = aps.select("area_id", "apMACAddress", "ap_id")
    return (
        keyed.select("area_id", "pk", "apMACAddress", "apSignalStrength")
        .join(p, ["area_id", "pk"], "inner")
        .join(a, ["area_id", "apMACAddress"], "inner")
        .select("area_id", "split", "new_tp_id", "ap_id", "apMACAddress", "apSignalStrength")
    )


def survey_point_table(keyed: DataFrame, params: BuildParams = BuildParams()) -> DataFrame:
    """Survey points with their split and both ids."""
    return split_reindex(train_validation_split(survey_points(keyed), params.split_seed, params.train_ratio))


def dataset_parts(stationary: DataFrame, params: BuildParams = BuildParams()) -> dict[str, DataFrame]:
    """All feature tables of one build from the stored stationary observations."""
    keyed = keyed_features(stationary)
    points = survey_point_table(keyed, params)
    aps = ap_table(stationary)
    return {"keyed": keyed, "points": points, "aps": aps, "rssi": rssi_rows(keyed, points, aps)}
