"""Telling the area of a phone from the access points it hears, without any position.

The model is a table with one row per access point: the areas where it is heard and how strongly hearing it speaks for
each. It is learnt by counting, stored as Parquet, and applied by a join, so neither side has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.sources.sinks import stage_write
from wifiprint.sources.tables import run_dir

#: Areas kept per access point, those that it speaks for most. A public network can be heard in hundreds.
AREAS_PER_AP = 8
#: Share of an area's scans in which an access point from elsewhere might be heard.
_BACKGROUND = 0.001

MODEL_SCHEMA = "apMACAddress string, areas array<struct<weight: double, area_id: string>>"


def fit_area_model(area_scans: DataFrame, path: str, areas_per_ap: int = AREAS_PER_AP) -> None:
    """Learn from scans assigned to areas and store the model under ``path``.

    As in naive Bayes, every access point counts for itself: with the logarithm of how much more often an area's
    scans hear it than chance would have it."""
    totals = area_scans.groupBy("area_id").agg(F.count(F.lit(1)).alias("scans"))
    heard = (
        area_scans.select("area_id", F.explode(F.array_distinct("wifiinfo.apMACAddress")).alias("apMACAddress"))
        .where("apMACAddress is not null").groupBy("area_id", "apMACAddress").agg(F.count(F.lit(1)).alias("heard"))
    )
    weight = F.log1p(F.col("heard") / F.col("scans") / F.lit(_BACKGROUND))
    weights = heard.join(totals, "area_id").select("apMACAddress", F.struct(weight.alias("weight"), "area_id").alias("area"))
    best = F.slice(F.sort_array(F.collect_list("area"), asc=False), 1, areas_per_ap)  # one entry per area at most
    weights.groupBy("apMACAddress").agg(best.alias("areas")).write.mode("overwrite").parquet(path)


def predict_areas(scans: DataFrame, model: DataFrame) -> DataFrame:
    """``scans`` with ``pred_area_id``, the area that their access points speak for most; ties go to the smaller id.

    Null if the model knows none of the access points. Rows stay as they are, repeated ones too."""
    spark = scans.sparkSession
    numbered = stage_write(scans.withColumn("_scan", F.monotonically_increasing_id()), run_dir(spark, "area_predictions"))
    votes = (
        numbered.select("_scan", F.explode(F.array_distinct("wifiinfo.apMACAddress")).alias("apMACAddress"))
        .join(model, "apMACAddress").select("_scan", F.inline("areas"))
        .groupBy("_scan", "area_id").agg(F.round(F.sum("weight"), 9).alias("weight"))
        .groupBy(F.col("_scan").alias("_voted")).agg(F.min(F.struct((-F.col("weight")).alias("w"), "area_id")).alias("best"))
    )
    return numbered.join(votes, F.col("_scan") == F.col("_voted"), "left").select(*scans.columns, F.col("best.area_id").alias("pred_area_id"))


def read_area_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)
