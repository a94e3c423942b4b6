"""Feature tables reduce equal observations before they compare them."""

from __future__ import annotations

from wifiprint.operators import features


def test_observations_are_reduced_by_hashing(spark, monkeypatch):
    plans: list[str] = []
    numbered = features.running_totals
    monkeypatch.setattr(features, "running_totals", lambda df, *a: (plans.append(df._jdf.queryExecution().executedPlan().toString()), numbered(df, *a))[1])
    names = ["apMACAddress", "apSSID", "bandWidth", "area_id", *(n for n, _ in features.KEY_TYPES), "wificonnssid", "collecttype", "msmodel"]
    obs = spark.createDataFrame([("m", s, "20", "a", *["1"] * 12) for s in "xyx"], ", ".join(f"{n} string" for n in names))
    pts, aps = features.survey_points(features.keyed_features(obs)), features.ap_table(obs)
    assert [(r.tp_id, r.msmodel) for r in pts.collect()] == [(1, "1")]
    assert [(r.ap_id, r.apSSID) for r in aps.collect()] == [(1, "y")]
    # Observations are many and equal; sorting, which the least struct and the greatest text need, is left to what remains.
    assert len(plans) == 2 and all("HashAggregate" in p for p in plans)
