"""Streams take a backlog of landed files together."""

from __future__ import annotations

from wifiprint.streaming import jobs


def test_a_backlog_of_files_is_taken_in_one_batch(spark, scratch):
    for n in range(3):
        spark.createDataFrame([(f"f{n}", 1, "x")], jobs.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def batches(name: str, **options) -> list[int]:
        sizes: list[int] = []
        lines = jobs.lines_stream(spark, f"{scratch}/in", **options)
        writer = lines.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
        writer.option("checkpointLocation", f"{scratch}/{name}").trigger(availableNow=True).start().awaitTermination()
        return sizes

    assert batches("all") == [3]
    assert sum(batches("each", bytes_per_trigger=1)) == 3


def test_a_backlog_of_scans_is_taken_in_one_batch(spark, scratch):
    for n in range(3):
        spark.range(n, n + 1).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    sizes: list[int] = []
    scans = jobs.scans_stream(spark, f"{scratch}/in", spark.range(1).schema)
    writer = scans.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    writer.option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [3]
