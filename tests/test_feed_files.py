"""Delivered files are read whole and numbered, and a corrected delivery replaces the earlier one."""

from __future__ import annotations

import os

from wifiprint.operators.areas import read_region_csv
from wifiprint.operators.partner import partner_feed_ingest, read_partner_files


def _deliver(root, path, text):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", newline="") as f:
        f.write(text)


def _line(store_time="1709262000", kind="1"):
    """A made-up client line without any readings."""
    head = [store_time, *["x"] * 8, kind, *["x"] * 44]
    return "|".join([*head, "0", "0", "0", "0", "0", *["0"] * 20])


def test_partner_and_area_files(spark, scratch):
    row = ["a", "b", "c", "t", "2024-03-02 10:00:00", "os", "1", "phone", "p", "n", "c", "x", "1", 'say "hi"', "37.5",
           "127.1", "aa:bb,Cafe,-50,6\tcc,dd", "", "20240302"]
    _deliver(scratch, "partner/part-0", "\x01".join(row) + "\n")
    scan = partner_feed_ingest(read_partner_files(spark, f"{scratch}/partner")).collect()[0]
    assert (str(scan.collect_dt), scan.gt_latitude, scan.wifiinfocnt, len(scan.wifiinfo)) == ("2024-03-02", "37.5", "2", 1)
    header = "use_yn,longitude_wifi_2,longitude_wifi_1,latitude_wifi_2,latitude_wifi_1,area_name,area_id"
    _deliver(scratch, "areas.csv", f"{header}\nY,4, 3 ,2,x,Hall,007\n")
    assert [tuple(r) for r in read_region_csv(spark, f"{scratch}/areas.csv").collect()] == [("007", None, 2, 3, 4, "Y")]
