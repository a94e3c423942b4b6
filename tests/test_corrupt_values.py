"""Corrupt or extreme values pass through without stopping a job."""

from __future__ import annotations

import pytest

from wifiprint.operators.access_points import blocklist_keywords, ssid_blocklist_filter
from wifiprint.operators.client_log import collect_date, validated


def _line(store_time="1704121200", aps="0"):
    """A made-up line without any readings."""
    return "|".join([store_time, *["x"] * 53, aps, "0", "0", "0", "0", *["0"] * 20])


@pytest.mark.parametrize(
    ("line", "reason"),
    [(_line(aps="2000000000000000000"), "bad_wifi_count"), (_line(aps="99999999999999999999"), "bad_wifi_count"), (_line(), None)],
)
def test_huge_ap_counts_are_rejected(spark, line, reason):
    lines = spark.createDataFrame([("a", 1, line)], "file_path string, line_no long, line string")
    assert [r.reason for r in validated(lines).select("reason").collect()] == [reason]


def test_store_time_out_of_range_gives_a_null_date(spark):
    times = ["17041211990000", "1704121199", "1704121200"]
    lines = spark.createDataFrame([("a", i, _line(t)) for i, t in enumerate(times)], "file_path string, line_no long, line string")
    assert {r.idcsstoretime: str(r.collect_dt) for r in collect_date(lines).collect()} == dict(
        zip(times, ["None", "2024-01-01", "2024-01-02"], strict=True)
    )


def test_blocklists_of_any_length(spark):
    names = [("Egghead Books",), ("My.Hotspot",), ("",), (None,), ("cafe",), ("kw9999",), ("myXhotspot",)]
    obs = spark.createDataFrame(names, "apSSID string")
    for more in ([], [f"kw{i}" for i in range(10_001)]):
        words = blocklist_keywords(["egg", "y.HOT", "  ", "", None, *more])
        kept = {r.apSSID for r in ssid_blocklist_filter(obs, words).collect()}
        assert kept == {"", "cafe", "myXhotspot"} | (set() if more else {"kw9999"})


def test_lateness_of_delivered_files(spark):
    from wifiprint.plans.ingest_queries import file_lateness

    # 2024-03-01 and 2024-02-28, 12:00 in Seoul; the third time fits no date, the last line is too short.
    texts = [_line("1709262000"), _line("1709089200"), _line("17041211990000"), "short"]
    rows = [("inbox/20240302/ctx_a/context_1.log", i + 1, x) for i, x in enumerate(texts)]
    rows += [("inbox/20240302/ctx_a/context_2.log", 1, "short"), ("inbox/20240302/scratch/context_3.log", 1, texts[0])]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    found = {r.file_path[-5]: (str(r.day), r.n_stored, r.n_earlier, r.max_days_late) for r in file_lateness(lines).collect()}
    assert found == {"1": ("2024-03-02", 3, 2, 3), "2": ("2024-03-02", 0, 0, 0)}


def test_area_bounds_beyond_the_globe(spark):
    from decimal import Decimal

    from wifiprint.operators.areas import assign_areas

    bounds = {
        "home": ("37000000", "37005000", "127000000", "127005000"),
        "typing error": ("37000000", "9000000000000000000", "127000000", "127005000"),
        "world": ("-9223372036854775808", "9223372036854775807", "-9223372036854775808", "9223372036854775807"),
        "country": ("33000000", "39000000", "124000000", "132000000"),
        "none": ("37005000", "37000000", "127000000", "127005000"),
        "unknown": ("", "37005000", "127000000", "127005000"),
    }
    boxes = spark.createDataFrame([(k, *v, "Y") for k, v in bounds.items()], "area_id string, latitude_wifi_1 string, latitude_wifi_2 string, longitude_wifi_1 string, longitude_wifi_2 string, use_yn string")
    points = {"a": ("37.005", "127"), "b": ("80", "127.001"), "c": ("-33.5", "-70.25"), "d": ("33", "132"), "e": (None, "127")}
    scans = spark.createDataFrame(
        [(k, "1", (Decimal(lon), lat and Decimal(lat))) for k, (lat, lon) in points.items()],
        "name string, collecttype string, gt_point struct<lon: decimal(16,12), lat: decimal(16,12)>",
    )
    found = {(r.name, r.area_id) for r in assign_areas(scans, boxes, None, columns=["name", "area_id"]).collect()}
    assert found == {
        ("a", "home"), ("a", "typing error"), ("a", "world"), ("a", "country"),
        ("b", "typing error"), ("b", "world"), ("c", "world"), ("d", "world"), ("d", "country"),
    }


@pytest.mark.parametrize(
    ("kind", "ci", "parts"),
    [
        ("LTE", "25609", (100, 2, 25611)), ("NR", "1638405", (100, 5, 1638405)), ("LTE", "12\r", (None,) * 3), ("GSM", "12", (None,) * 3),
        ("LTE", "9223372036854775807", (36028797018963967, 63, 9223372036854775807)),
        ("LTE", "4611686018427387903", (18014398509481983, 63, 4611686018427387903)),
        ("NR", "9223372036854775807", (562949953421311, 16383, 9223372036854775807)), ("NR", "9223372036854775808", (None,) * 3),
    ],
)
def test_cell_ids_of_any_size(spark, kind, ci, parts):
    from wifiprint.operators.monitoring import cell_id_enrich

    scan = spark.createDataFrame([("d", "1", kind, ci)], "android_id string, idcsstoretime string, cell_nettype string, cell_ci string")
    assert tuple(cell_id_enrich(scan).first())[4:] == parts


def test_numbers_that_end_in_a_carriage_return_are_no_integers(spark):
    assert [r.reason for r in validated(spark.createDataFrame([("a", 1, _line(aps="0\r"))], "file_path string, line_no long, line string")).collect()] == ["bad_wifi_count"]


def test_device_estimates_of_small_groups_are_exact(spark):
    from pyspark.sql import functions as F

    from wifiprint.operators.monitoring import approx_area_devices

    scans = spark.range(20_000).select(
        (F.col("id") / 10).cast("int").cast("string").alias("area_id"), F.lit("2024-03-01").cast("date").alias("collect_dt"), F.md5(F.col("id").cast("string")).alias("android_id")
    )
    assert approx_area_devices(scans).where("n_devices_est <> 10").count() == 0
