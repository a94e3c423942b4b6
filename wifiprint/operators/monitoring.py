"""Monitoring and upkeep of the scan table.

Every report is one grouped aggregation over built-in expressions, so Spark
combines partial aggregates map-side before shuffling: a device, area or AP
that dominates the input collapses to one partial row per task.  Distinct
counts are exact (Spark expands them into a second grouping level, still
partially aggregated) unless a report is named approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiprint.config import DEFAULT_ZONE, QualityLimits
from wifiprint.functions.numbers import UNSIGNED_PATTERN, decimal_of, is_number
from wifiprint.functions.times import local_date_of_epoch
from wifiprint.operators.quality import quality_parts

EPOCH_SECONDS_PATTERN = r"^[0-9]{10}\z"


def _n() -> Column:
    return F.count(F.lit(1))


def _bad_coordinate(c: str) -> Column:
    return ~F.coalesce(is_number(c), F.lit(False)) | F.coalesce(decimal_of(c) == 0, F.lit(False))


def daily_ingest_summary(scans: DataFrame) -> DataFrame:
    """Per collection day and feed: rows, devices, AP entries and rows whose
    position is unreadable or zero."""
    return scans.groupBy("collect_dt", "collecttype").agg(
        _n().alias("n_rows"),
        F.count_distinct("android_id").alias("n_devices"),
        F.coalesce(F.sum(F.size("wifiinfo")), F.lit(0)).cast("long").alias("n_wifi_entries"),
        F.count_if(_bad_coordinate("gt_latitude") | _bad_coordinate("gt_longitude")).alias("n_bad_position"),
    )


def area_coverage_daily(area_scans: DataFrame) -> DataFrame:
    """Per area and day: scans, devices and distinct APs heard.

    Scans and devices are counted before the heard APs are flattened."""
    day = ["area_id", "collect_dt"]
    scans = area_scans.groupBy(*day).agg(_n().alias("n_scans"), F.count_distinct("android_id").alias("n_devices"))
    heard = area_scans.select(*day, F.explode("wifiinfo.apMACAddress").alias("mac")).where("mac is not null").distinct()
    aps = heard.groupBy(*(F.col(c).alias(f"_{c}") for c in day)).agg(_n().alias("aps"))
    same = F.col("area_id").eqNullSafe(F.col("_area_id")) & F.col("collect_dt").eqNullSafe(F.col("_collect_dt"))
    return scans.join(aps, same, "left").select(*day, "n_scans", "n_devices", F.coalesce("aps", F.lit(0)).cast("long").alias("n_aps"))


def approx_area_devices(area_scans: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Per area and day: exact scan count and an estimate of the distinct devices.

    A theta sketch keeps at most 2^``sketch_bits`` hashes, so it is exact for small groups, off by 2% or so
    for large ones, and cheap over long histories."""
    return area_scans.groupBy("area_id", "collect_dt").agg(
        _n().alias("n_scans"),
        F.theta_sketch_estimate(F.theta_sketch_agg("android_id", sketch_bits)).cast("double").alias("n_devices_est"),
    )


def device_contribution(scans: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Per device: scans, scans passing the quality rule, active days, first and
    last day, and distinct models."""
    return scans.groupBy("android_id").agg(
        _n().alias("n_scans"),
        F.count_if(quality_parts(limits)["passes"]).alias("n_good"),
        F.count_distinct("collect_dt").alias("n_days"),
        F.min("collect_dt").alias("first_dt"),
        F.max("collect_dt").alias("last_dt"),
        F.count_distinct("msmodel").alias("n_models"),
    )


def quality_branch_breakdown(window_scans: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Per feed and fix context: scans, passing scans, scans with too few APs and
    scans without an accuracy."""
    parts = quality_parts(limits)
    return window_scans.groupBy("collecttype", "in_out_none").agg(
        _n().alias("n_scans"),
        F.count_if(parts["passes"]).alias("n_pass"),
        F.count_if(~parts["enough_aps"]).alias("n_few_aps"),
        F.count_if(~parts["has_accuracy"]).alias("n_no_accuracy"),
    )


def late_scan_report(scans: DataFrame, zone: str = DEFAULT_ZONE, window_end_days: int = 2) -> DataFrame:
    """Per local collection day: scans with epoch-second times, how many were
    stored over an hour or a day late, the largest lag, and how many landed in
    a ``collect_dt`` more than ``window_end_days`` after the collection day (a
    build run then has already passed them)."""
    timed = scans.where(
        F.col("collecttime").rlike(EPOCH_SECONDS_PATTERN) & F.col("idcsstoretime").rlike(EPOCH_SECONDS_PATTERN)
    )
    collected = F.col("collecttime").cast("long")
    lag = F.col("idcsstoretime").cast("long") - collected
    rows = timed.select(
        local_date_of_epoch(collected, zone).alias("collect_day"), lag.alias("lag"), "collect_dt"
    )
    return rows.groupBy("collect_day").agg(
        _n().alias("n_scans"),
        F.count_if(F.col("lag") > 3600).alias("n_late_hour"),
        F.count_if(F.col("lag") > 86400).alias("n_late_day"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.date_diff("collect_dt", "collect_day") > window_end_days).alias("n_after_window"),
    )


# Cell-id layouts: the low bits of an LTE id are 6 of the sector and 2 of the carrier, those of an NR id 14 of
# the sector. The base station is the rest.
LTE_STATION_SHIFT, LTE_SECTOR_SHIFT, NR_STATION_SHIFT = 8, 2, 14


def cell_id_parts(nettype: Column, cell_ci: Column) -> dict[str, Column]:
    """Base station, sector and recomposed id of an LTE or NR cell id."""
    ci = F.when(cell_ci.rlike(UNSIGNED_PATTERN), cell_ci.try_cast("long"))
    lte, nr = nettype == "LTE", nettype == "NR"
    low = lambda bits: ci.bitwiseAND(F.lit((1 << bits) - 1))
    return {
        "station": F.when(lte, F.shiftright(ci, LTE_STATION_SHIFT)).when(nr, F.shiftright(ci, NR_STATION_SHIFT)),
        "sector": F.when(lte, F.shiftright(low(LTE_STATION_SHIFT), LTE_SECTOR_SHIFT)).when(nr, low(NR_STATION_SHIFT)),
        "recomposed": F.when(lte, ci.bitwiseOR(F.lit((1 << LTE_SECTOR_SHIFT) - 1))).when(nr, ci),
    }


def cell_id_enrich(scans: DataFrame) -> DataFrame:
    parts = cell_id_parts(F.col("cell_nettype"), F.col("cell_ci"))
    return scans.select(
        "android_id", "idcsstoretime", "cell_nettype", "cell_ci",
        *[parts[k].alias(k) for k in ("station", "sector", "recomposed")],
    )


def scan_dedup(scans: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns, arrays in order, NULL equal
    to NULL).  Copies share their ``collect_dt``, so the shuffle spreads the
    table evenly by the hash of whole rows."""
    return scans.dropDuplicates()


def approx_hot_macs(scans: DataFrame, share: float = 0.0075) -> DataFrame:
    """MACs holding more than ``share`` of all AP entries, with their counts.

    Counts are exact: a grouped count is partially aggregated map-side, so a
    MAC heard in most scans costs one row per task, and the total is a scalar
    subquery.  With the default share every MAC above 1% of the entries is
    reported and none below 0.5%.
    """
    entries = scans.select(F.explode("wifiinfo.apMACAddress").alias("apMACAddress"))
    total = entries.agg(_n()).scalar()
    counts = entries.groupBy("apMACAddress").agg(_n().alias("count_est"))
    return counts.where(F.col("count_est") > total * F.lit(share))


def approx_rssi_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per area and AP: readable RSSI count and approximate 10th, 50th and 90th
    percentiles (Greenwald-Khanna summaries with rank error 1/``accuracy``)."""
    rssi = F.when(F.col("apSignalStrength").rlike(r"^-?[0-9]+\z"), F.col("apSignalStrength").try_cast("int"))
    rows = observations.select("area_id", "apMACAddress", rssi.alias("rssi")).where(F.col("rssi").isNotNull())
    q = F.percentile_approx("rssi", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("area_id", "apMACAddress").agg(_n().alias("n"), q.alias("q")).select(
        "area_id", "apMACAddress", "n",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
    )
