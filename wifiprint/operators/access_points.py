"""Stages 3 and 4: one row per heard AP, support and centre, movable APs.

Every per-AP statistic is a constant-size aggregate (count, sum, min, max,
average), so Spark combines it map-side before the shuffle and a hot AP never
sends its rows to one task.  Stage 3 and stage 4 need the observations joined
to their group's statistics only once: the support filter, the centre and the
movable-AP decision are all decided on the small per-group table first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wifiprint.config import BuildParams
from wifiprint.functions.geo import point_of
from wifiprint.functions.numbers import decimal_of
from wifiprint.functions.text import contains_any
from wifiprint.schema import OBSERVATION_FIELDS

AP_GROUP = ["area_id", "apMACAddress", "apSSID"]
# Up to so many keywords are tested one by one; beyond, parts of the SSID are looked up.
_FEW_KEYWORDS = 100


def wifi_explode(area_scans: DataFrame) -> DataFrame:
    """One row per ``wifiinfo`` element, with the area-scan context (minus the
    point and the array) and the element's six fields. A survey-point key ``pk`` is carried along."""
    context = [c for c in [*OBSERVATION_FIELDS, "pk"] if c in area_scans.columns]
    return area_scans.select(*context, F.inline("wifiinfo"))


def blocklist_keywords(keywords: DataFrame | list[str]) -> list[str]:
    """Non-blank keywords, lower-cased and de-duplicated."""
    if isinstance(keywords, DataFrame):
        keywords = [r["keyword"] for r in keywords.select("keyword").distinct().collect()]
    return sorted({k.lower() for k in keywords if k and k.strip()})


def _holds_any(ssid: Column, keywords: list[str]) -> Column:
    """Whether the lower-cased SSID contains one of many keywords: its parts of the keywords'
    lengths are looked up in a hash set, so the cost depends on the SSID, not on the list."""
    text = F.lower(ssid)
    lengths = F.array(*[F.lit(n) for n in sorted({len(k) for k in keywords})])
    return F.exists(
        F.filter(lengths, lambda n: n <= F.length(text)),
        lambda n: F.exists(
            F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n).isin(keywords)
        ),
    )


def ssid_blocklist_filter(obs: DataFrame, keywords: list[str]) -> DataFrame:
    """Drop rows whose lower-cased SSID contains any keyword; a NULL SSID is dropped
    and an empty one kept.  With no keyword every row is kept."""
    if not keywords:
        return obs
    ssid = F.col("apSSID")
    blocked = contains_any(ssid, keywords) if len(keywords) <= _FEW_KEYWORDS else _holds_any(ssid, keywords)
    return obs.where(ssid.isNotNull() & ~blocked)


def _lon() -> Column:
    return decimal_of("gt_longitude", 16, 12)


def _lat() -> Column:
    return decimal_of("gt_latitude", 16, 12)


def ap_observation_stats(obs: DataFrame, with_positions: bool = True) -> DataFrame:
    """Per (area, MAC, SSID): row count and, on request, the sorted positions.

    Positions are first reduced to (position, multiplicity) pairs, which Spark
    combines map-side, and expanded back only in the final per-group array.
    """
    counts = obs.groupBy(*AP_GROUP).agg(F.count(F.lit(1)).alias("total"))
    if not with_positions:
        return counts
    pos = (
        obs.select(*AP_GROUP, _lon().alias("lon"), _lat().alias("lat"))
        .groupBy(*AP_GROUP, "lon", "lat")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*AP_GROUP)
        .agg(F.sort_array(F.collect_list(F.struct("lon", "lat", "n"))).alias("runs"))
        .select(
            *AP_GROUP,
            F.flatten(F.transform(
                "runs",
                lambda r: F.array_repeat(F.struct(r["lon"].alias("lon"), r["lat"].alias("lat")),
                                         r["n"].cast("int")),
            )).alias("positions"),
            F.aggregate("runs", F.lit(0).cast("long"), lambda a, r: a + r["n"]).alias("total"),
        )
    )
    return pos.select(*AP_GROUP, "total", "positions")


def ap_recency_counts(obs: DataFrame, end_date: dt.date, days: int = 5) -> DataFrame:
    """Per (area, MAC, SSID): rows at most ``days`` before ``end_date`` and the rest."""
    recent = F.datediff(F.lit(end_date), F.col("collect_dt")) <= days
    return obs.groupBy(*AP_GROUP).agg(
        F.count_if(F.coalesce(recent, F.lit(False))).alias("n_recent"),
        F.count_if(~F.coalesce(recent, F.lit(False))).alias("n_older"),
    )


def ap_centroid(obs: DataFrame) -> DataFrame:
    """Per (area, MAC, SSID): row count and the plain mean position."""
    return obs.groupBy(*AP_GROUP).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(_lon()).cast("double").alias("center_lon"),
        F.avg(_lat()).cast("double").alias("center_lat"),
    )


def ap_min_support(stats: DataFrame, n: int = 10) -> DataFrame:
    return stats.where(F.col("total") >= n)


def _snap(degrees: Column, scale: int, cell: int) -> Column:
    v = (degrees * F.lit(scale)).cast("long")  # truncated toward zero
    return (v / F.lit(cell)).cast("long") * F.lit(cell)


def ap_group_stats(obs: DataFrame, params: BuildParams = BuildParams()) -> DataFrame:
    """Everything later stages need per (area, MAC, SSID), in one aggregation:
    count, mean position and the snapped coordinate range."""
    lat_s = _snap(_lat(), params.spread_scale, params.spread_cell)
    lon_s = _snap(_lon(), params.spread_scale, params.spread_cell)
    return obs.groupBy(*AP_GROUP).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(_lon()).cast("double").alias("center_lon"),
        F.avg(_lat()).cast("double").alias("center_lat"),
        F.min(lat_s).alias("lat_min"), F.max(lat_s).alias("lat_max"),
        F.min(lon_s).alias("lon_min"), F.max(lon_s).alias("lon_max"),
    )


def ap_daily_statistics(obs: DataFrame) -> DataFrame:
    """Per day, area, MAC and SSID: row count, exact sums and extremes of the positions. Unlike means, these of
    several days add up to those of the whole period."""
    both = {"lat": _lat(), "lon": _lon()}
    return obs.groupBy("collect_dt", *AP_GROUP).agg(
        F.count(F.lit(1)).alias("n_obs"),
        *(F.sum(c).cast("decimal(26,12)").alias(f"sum_{k}") for k, c in both.items()),
        *(f(c).alias(f"{name}_{k}") for k, c in both.items() for name, f in (("min", F.min), ("max", F.max))),
    ).select("collect_dt", *AP_GROUP, "n_obs", "sum_lat", "sum_lon", "min_lat", "max_lat", "min_lon", "max_lon")


def merged_group_stats(daily: DataFrame, params: BuildParams = BuildParams()) -> DataFrame:
    """What :func:`ap_group_stats` gives for the observations of several days, from the days' statistics."""

    def centre(k: str) -> Column:
        # Divided as whole numbers of 10^-16 degrees, the precision in which Spark averages these decimals.
        total = (F.sum(f"sum_{k}") * F.lit(Decimal(10**16))).cast("decimal(38,0)")
        mean = F.round(total / F.sum("n_obs").cast("decimal(20,0)"), 0).cast("decimal(20,0)")
        return (mean * F.lit(Decimal("1E-16"))).cast("double").alias(f"center_{k}")

    def end(f: Callable, name: str, k: str) -> Column:
        return _snap(f(f"{name}_{k}"), params.spread_scale, params.spread_cell).alias(f"{k}_{name}")

    return daily.groupBy(*AP_GROUP).agg(
        F.sum("n_obs").alias("total"), centre("lon"), centre("lat"),
        end(F.min, "min", "lat"), end(F.max, "max", "lat"), end(F.min, "min", "lon"), end(F.max, "max", "lon"),
    )


def _spread(d_lat: Column, d_lon: Column) -> Column:
    return (F.sqrt(d_lat.cast("double") ** 2 + d_lon.cast("double") ** 2) / 10).cast("long")


def grid_spread(group_stats: DataFrame, limit: int = 1130) -> DataFrame:
    """Per MAC across all areas: snapped ranges, spread and the movable flag."""
    per_mac = group_stats.groupBy("apMACAddress").agg(
        (F.max("lat_max") - F.min("lat_min")).alias("d_lat"),
        (F.max("lon_max") - F.min("lon_min")).alias("d_lon"),
    )
    spread = _spread(F.col("d_lat"), F.col("d_lon"))
    return per_mac.select(
        "apMACAddress", "d_lat", "d_lon", spread.alias("spread"), (spread > limit).alias("movable")
    )


def relocations(obs: DataFrame, params: BuildParams = BuildParams()) -> DataFrame:
    """Per movable MAC of the supported observations ``obs``: the first date that parts its rows into two places.

    ``moved_dt`` is null for access points that are on the move all the time. A MAC is reduced to one row per day
    before its days are compared."""
    places = {"lat": _snap(_lat(), params.spread_scale, params.spread_cell), "lon": _snap(_lon(), params.spread_scale, params.spread_cell)}
    days = obs.where("apMACAddress is not null").groupBy("apMACAddress", "collect_dt").agg(
        F.count(F.lit(1)).alias("n"),
        *(f(c).alias(f"{k}_{name}") for k, c in places.items() for name, f in (("min", F.min), ("max", F.max))),
    )
    by_day = Window.partitionBy("apMACAddress").orderBy("collect_dt")
    before, since = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(0, Window.unboundedFollowing)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def movable(days: WindowSpec) -> Column:
        ranges = (F.max(f"{k}_max").over(days) - F.min(f"{k}_min").over(days) for k in places)
        return _spread(*ranges) > params.spread_limit

    # Nothing lies before the first day, so its comparison is null.
    parted = days.select(
        "apMACAddress", "n", movable(whole).alias("movable"),
        F.when(~movable(before) & ~movable(since), F.struct("collect_dt", F.sum("n").over(since).alias("n"))).alias("move"),
    )
    return parted.where("movable").groupBy("apMACAddress").agg(F.sum("n").alias("n_obs"), F.min("move").alias("move")).select(
        "apMACAddress", "n_obs", F.col("move.collect_dt").alias("moved_dt"), F.col("move.n").alias("n_after")
    )


def _attach(obs: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner join of observations to kept groups on (area, MAC, SSID), NULL-safe on
    the SSID, adding the group's centre."""
    g = groups.select(
        F.col("area_id").alias("_g_area"), F.col("apMACAddress").alias("_g_mac"),
        F.col("apSSID").alias("_g_ssid"), "center_lon", "center_lat",
    )
    cond = (
        (F.col("area_id") == F.col("_g_area"))
        & (F.col("apMACAddress") == F.col("_g_mac"))
        & F.col("apSSID").eqNullSafe(F.col("_g_ssid"))
    )
    return obs.join(g, cond, "inner").drop("_g_area", "_g_mac", "_g_ssid")


def ap_observation_build(
    obs: DataFrame, params: BuildParams = BuildParams(), group_stats: DataFrame | None = None
) -> DataFrame:
    """Stage 3: rows of groups with at least ``min_support`` rows, plus the centre."""
    stats = group_stats if group_stats is not None else ap_group_stats(obs, params)
    return _attach(obs, stats.where(F.col("total") >= params.min_support))


def stationary_observation_build(
    obs: DataFrame, params: BuildParams = BuildParams(), group_stats: DataFrame | None = None
) -> DataFrame:
    """Stages 3 and 4 in one pass over the observations.

    The movable decision is computed on the supported groups' snapped ranges
    (min and max compose), then removed from the small group table with an
    anti join, so the observations are joined once.
    """
    stats = group_stats if group_stats is not None else ap_group_stats(obs, params)
    supported = stats.where(F.col("total") >= params.min_support)
    movable = grid_spread(supported, params.spread_limit).where("movable").select("apMACAddress")
    kept = supported.join(movable, "apMACAddress", "left_anti")
    return _attach(obs, kept)


def observation_columns() -> list[str]:
    return OBSERVATION_FIELDS + ["center_lon", "center_lat"]

