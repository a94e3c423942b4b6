"""The daily dataset build: scans -> per-area training and validation sets.

Stages 1-4 are one lazy plan (window, quality, area assignment, explode,
blocklist, support, centre, movable APs).  Its result, the stationary
observations, is written once as a stage table; the feature tables are then
built from those files, so a lost executor only recomputes from the stage
table and the six outputs never re-run the upstream plan.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiprint.config import BuildParams
from wifiprint.operators.access_points import (
    ap_daily_statistics,
    blocklist_keywords,
    ssid_blocklist_filter,
    stationary_observation_build,
    wifi_explode,
)
from wifiprint.operators.areas import assign_areas, region_origin
from wifiprint.operators.features import POINT_COLUMNS, dataset_parts, point_key
from wifiprint.operators.quality import date_window_filter, good_scans
from wifiprint.plans.daily_statistics import read_days, store_days, window_group_stats
from wifiprint.sources.sinks import read_by_area, stage_write, write_by_area
from wifiprint.sources.tables import has_success_marker, run_dir

RSSI_COLUMNS = ["area_id", "new_tp_id", "ap_id", "apMACAddress", "apSignalStrength"]
RSSI_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()), T.StructField("new_tp_id", T.IntegerType()),
    T.StructField("ap_id", T.IntegerType()), T.StructField("apMACAddress", T.StringType()),
    T.StructField("apSignalStrength", T.StringType()),
])
AP_SCHEMA = T.StructType([
    T.StructField("area_id", T.StringType()), T.StructField("ap_id", T.IntegerType()),
    T.StructField("apMACAddress", T.StringType()), T.StructField("apSSID", T.StringType()),
    T.StructField("bandWidth", T.StringType()),
])
AP_COLUMNS = ["area_id", "ap_id", "apMACAddress", "apSSID", "bandWidth"]
TP_COLUMNS = POINT_COLUMNS + ["new_tp_id"]
SPLITS = ("train", "validation")
COMPLETE_MARKER = "_build_complete"


# Run dates that a backfill builds at the same time.
DATES_AT_ONCE = 8


def area_scans(
    scans: DataFrame, boxes: DataFrame, polygons: DataFrame, params: BuildParams = BuildParams()
) -> DataFrame:
    """Stages 1 and 2: good scans of the window, one row per matching area."""
    return assign_areas(
        good_scans(scans, params), boxes, polygons,
        box_types=params.box_types, polygon_types=params.polygon_types,
        cell=params.area_join_cell,
    )


def observations(
    scans: DataFrame, boxes: DataFrame, polygons: DataFrame, keywords: list[str],
    params: BuildParams = BuildParams(),
) -> DataFrame:
    """Area scans flattened to one row per heard AP, blocklisted SSIDs removed."""
    return ssid_blocklist_filter(wifi_explode(area_scans(scans, boxes, polygons, params)), keywords)


def stationary_observations(
    scans: DataFrame, boxes: DataFrame, polygons: DataFrame, keywords: list[str],
    params: BuildParams = BuildParams(),
) -> DataFrame:
    """Stages 1-4. The area scans are stored first, so that ``scans`` are read, judged and placed once; counting the
    access points and picking their rows both start from the stored ones. So is each scan's survey-point key ``pk``."""
    spark = scans.sparkSession
    keyed = area_scans(scans, boxes, polygons, params).drop("gt_point").withColumn("pk", point_key())
    placed = stage_write(keyed, run_dir(spark, "area_scans"))
    return stationary_observation_build(ssid_blocklist_filter(wifi_explode(placed), keywords), params)


def dataset_folder(out_root: str, as_of: dt.date, params: BuildParams = BuildParams()) -> str:
    """Datasets are filed under the last day of their window."""
    day = as_of - dt.timedelta(days=params.window_end_days)
    return f"{out_root.rstrip('/')}/{day.isoformat()}"


def fingerprint_dataset(
    spark: SparkSession,
    scans: DataFrame,
    boxes: DataFrame,
    polygons: DataFrame,
    keywords: DataFrame | list[str],
    out_root: str,
    params: BuildParams = BuildParams(),
    staged_area_scans: DataFrame | None = None,
    daily_statistics: DataFrame | None = None,
) -> str:
    """Build and overwrite the six tables of one run date; returns their folder.

    Layout: ``ap``, ``train/tp``, ``validation/tp``, ``train/rssi``,
    ``validation/rssi`` and ``train/MIN``, each partitioned by ``area_id``.
    ``staged_area_scans``, when given, holds area scans of a period covering
    this run's window (see :func:`dataset_backfill`); ``scans`` is then unused.
    ``daily_statistics`` of the same scans save counting their access points again.
    """
    folder = dataset_folder(out_root, params.as_of, params)
    _mark(spark, folder, complete=False)
    words = blocklist_keywords(keywords)
    if staged_area_scans is None:
        stationary_plan = stationary_observations(scans, boxes, polygons, words, params)
    else:
        windowed = date_window_filter(
            staged_area_scans, params.as_of, params.window_begin_days, params.window_end_days
        )
        merged = None if daily_statistics is None else window_group_stats(daily_statistics, params)
        stationary_plan = stationary_observation_build(
            ssid_blocklist_filter(wifi_explode(windowed), words), params, merged
        )
    stationary = stage_write(stationary_plan, f"{folder}/_stage/stationary")
    parts = dataset_parts(stationary, params)
    points = parts["points"]
    rssi = stage_write(parts["rssi"].select("split", *RSSI_COLUMNS), f"{folder}/_stage/rssi")
    write_by_area(parts["aps"].select(*AP_COLUMNS), f"{folder}/ap", ["ap_id"])
    for split in SPLITS:
        in_split = F.col("split") == split
        write_by_area(points.where(in_split).select(*TP_COLUMNS), f"{folder}/{split}/tp", ["tp_id"])
        write_by_area(rssi.where(in_split).select(*RSSI_COLUMNS), f"{folder}/{split}/rssi")
    write_by_area(region_origin(boxes), f"{folder}/train/MIN")
    _mark(spark, folder, complete=True)
    return folder


def _mark(spark: SparkSession, folder: str, complete: bool) -> None:
    """Note whether the dataset in ``folder`` is whole; a build that stops midway leaves False."""
    spark.range(1).select(F.lit(complete).alias("complete")).write.mode("overwrite").parquet(
        f"{folder}/{COMPLETE_MARKER}"
    )


def read_rssi(spark: SparkSession, folder: str) -> DataFrame:
    """Both splits' written RSSI rows, labelled with their split."""
    frames = [
        read_by_area(spark, f"{folder}/{s}/rssi", RSSI_SCHEMA).select(F.lit(s).alias("split"), *RSSI_COLUMNS)
        for s in SPLITS
    ]
    return frames[0].unionByName(frames[1])


def split_summary(points: DataFrame, aps: DataFrame, rssi: DataFrame) -> DataFrame:
    """Per area with survey points: point counts per split, AP count, RSSI rows per split."""
    pts = points.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "validation").alias("n_validation"),
    )
    ap = aps.groupBy("area_id").agg(F.count(F.lit(1)).alias("n_aps"))
    rs = rssi.groupBy("area_id").agg(
        F.count_if(F.col("split") == "train").alias("n_rssi_train"),
        F.count_if(F.col("split") == "validation").alias("n_rssi_validation"),
    )
    return (
        pts.join(ap, "area_id", "left")
        .join(rs, "area_id", "left")
        .select(
            "area_id", "n_points", "n_train", "n_validation",
            F.coalesce("n_aps", F.lit(0)).cast("long").alias("n_aps"),
            F.coalesce("n_rssi_train", F.lit(0)).cast("long").alias("n_rssi_train"),
            F.coalesce("n_rssi_validation", F.lit(0)).cast("long").alias("n_rssi_validation"),
        )
    )


def written_summary(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`split_summary` of a written dataset folder."""
    area = T.StructType([T.StructField("area_id", T.StringType())])
    points = read_by_area(spark, f"{folder}/train/tp", area).select("area_id", F.lit("train").alias("split")).unionByName(
        read_by_area(spark, f"{folder}/validation/tp", area).select("area_id", F.lit("validation").alias("split"))
    )
    return split_summary(points, read_by_area(spark, f"{folder}/ap", AP_SCHEMA), read_rssi(spark, folder))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the last build of ``folder`` ran to its end."""
    marker = f"{folder}/{COMPLETE_MARKER}"
    if not has_success_marker(spark, marker):
        return False
    return not spark.read.schema("complete boolean").parquet(marker).where("complete").isEmpty()


def dataset_backfill(
    spark: SparkSession,
    scans: DataFrame,
    boxes: DataFrame,
    polygons: DataFrame,
    keywords: DataFrame | list[str],
    out_root: str,
    first: dt.date,
    last: dt.date,
    params: BuildParams = BuildParams(),
) -> list[tuple[dt.date, str]]:
    """Build every run date from ``first`` to ``last``; dates whose folder is
    complete are skipped, so a rerun after a stop resumes where it stopped.

    Quality filtering and area assignment do not depend on the run date, so
    they run once, over the union of all windows, into a stage table
    partitioned by ``collect_dt``; each date then reads only its own window's
    partitions instead of filtering and joining the same scans again. The
    statistics of the access points are stored per day too, and each date adds up its 29 days.
    """
    words = blocklist_keywords(keywords)
    days = []
    day = first
    while day <= last:
        days.append(day)
        day += dt.timedelta(days=1)
    pending = [d for d in days if not is_complete(spark, dataset_folder(out_root, d, _with_as_of(params, d)))]
    if pending:
        span = replace(
            params, as_of=max(pending),
            window_begin_days=params.window_begin_days + (max(pending) - min(pending)).days,
        )
        staged_path = f"{out_root.rstrip('/')}/_stage/area_scans/{min(pending).isoformat()}_{max(pending).isoformat()}"
        # The survey-point key is made once per scan, not for every observation of every date.
        plan = area_scans(scans, boxes, polygons, span).withColumn("pk", point_key())
        plan.hint("rebalance", "collect_dt").write.mode("overwrite").partitionBy("collect_dt").parquet(staged_path)
        staged = spark.read.schema(plan.schema).parquet(staged_path).select(*plan.columns)
        daily_path = f"{staged_path}_statistics"
        span_days = [span.window_start + dt.timedelta(days=i) for i in range((span.window_end - span.window_start).days + 1)]
        store_days(ap_daily_statistics(ssid_blocklist_filter(wifi_explode(staged), words)), daily_path, span_days)
        daily = read_days(spark, daily_path)
        # One date's small jobs leave most of a cluster idle, so several dates are built side by side.
        with ThreadPoolExecutor(DATES_AT_ONCE) as pool:
            builds = [
                pool.submit(
                    fingerprint_dataset, spark, scans, boxes, polygons, words, out_root, _with_as_of(params, d),
                    staged_area_scans=staged, daily_statistics=daily,
                )
                for d in pending
            ]
            for build in builds:
                build.result()
    return [(d, dataset_folder(out_root, d, _with_as_of(params, d))) for d in days]


def _with_as_of(params: BuildParams, as_of: dt.date) -> BuildParams:
    return replace(params, as_of=as_of)
