"""Text files read as numbered lines, in batch and as a stream."""

from __future__ import annotations

import os

from roadlens.operators import words
from roadlens.sources.lines import read_lines_stream, with_arrival_id
from roadlens.streaming.jobs import traffic_stream_job


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)


def test_read_lines_stream(spark, scratch):
    write_files(f"{scratch}/land", {"m1.txt": "to be\nor not\n", "m2.txt": "to be"})
    stream = read_lines_stream(spark, f"{scratch}/land")
    q = (
        words.word_count(stream)
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName("line_stream_counts")
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = {r.word: r["count"] for r in spark.sql("SELECT * FROM line_stream_counts").collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_arrival_ids_follow_the_files(spark, scratch):
    # Short and empty lines, several splits per file, and one landing time for all files.
    texts = {f"{name}.txt": "".join(f"{i}\n" if i % 3 else "\n" * 5 for i in range(400)) for name in "ab"}
    write_files(f"{scratch}/land", {**texts, "c.txt": "\n" * 300})
    for name in os.listdir(f"{scratch}/land"):
        os.utime(f"{scratch}/land/{name}", (1_700_000_000, 1_700_000_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        query = (
            with_arrival_id(read_lines_stream(spark, f"{scratch}/land"))
            .writeStream.format("parquet")
            .option("path", f"{scratch}/out")
            .option("checkpointLocation", f"{scratch}/ck")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert len({line_id for line_id, _, _ in rows}) == len(rows)
    for name, text in {**texts, "c.txt": "\n" * 300}.items():
        assert [line for _, file, line in rows if file.endswith(name)] == text.split("\n")[:-1]
