"""Text lines with their landing time, and topic-shaped message files."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from eventide.plans.entities import publishable
from eventide.plans.text import count_words_sliding
from eventide.sinks.topic import publish
from eventide.sources.lines import line_stream, read_lines
from eventide.sources.tables import read_table


def test_lines_carry_their_landing_time(spark, scratch):
    # Made-up lines in two landed files, one second apart.
    os.makedirs(f"{scratch}/in")
    for i, text in enumerate(["a b a\n", "b  c\n"]):
        path = f"{scratch}/in/f{i}.txt"
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    lines = read_lines(spark, f"{scratch}/in")
    got = sorted((r["value"], int(r["ingest_ts"].timestamp())) for r in lines.collect())
    assert got == [("a b a", 1_700_000_000), ("b  c", 1_700_000_001)]
    counts = count_words_sliding(lines.withColumn("line_id", F.monotonically_increasing_id()))
    assert counts.filter(F.col("word") == "a").agg(F.sum("count")).first()[0] == 2 * 5

    q = (line_stream(spark, f"{scratch}/in", files_per_batch=1).writeStream.format("memory")
         .queryName("landed_lines").option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True)
         .start())
    q.awaitTermination()
    assert spark.table("landed_lines").count() == 2


def test_publish_to_topic_files(spark, scratch, odd):
    msgs = read_table(spark, odd, "entity_messages")
    out = publishable(msgs)
    publish(out, path=f"{scratch}/topic")
    back = spark.read.parquet(f"{scratch}/topic")
    assert back.columns == ["key", "value", "topic"]
    assert back.count() == out.count()
    sample = back.first()
    assert json.loads(bytes(sample["value"]).decode("utf-8"))["id"] == int(bytes(sample["key"]).decode("utf-8"))


def test_line_files_through_the_sliding_word_stream(spark, scratch):
    from eventide.streaming.words import run_sliding_word_count_stream

    # Made-up lines in four landed files, each stamped with its landing second.
    os.makedirs(f"{scratch}/lines")
    texts = ["a b", "b\tc  ", "", "a a\nz"]
    for i, text in enumerate(texts):
        path = f"{scratch}/lines/f{i}.txt"
        with open(path, "w") as fh:
            fh.write(text + "\n")
        os.utime(path, (1_700_000_000 + 2 * i, 1_700_000_000 + 2 * i))
    stream = line_stream(spark, f"{scratch}/lines", files_per_batch=1)
    got = run_sliding_word_count_stream(spark, stream, f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/state")
    batch = count_words_sliding(read_lines(spark, f"{scratch}/lines").withColumn("line_id", F.lit(0)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_edit_feed_landed_as_json(spark, scratch, sf0001):
    from eventide.plans.edits import edit_volume_per_user
    from eventide.streaming.edits import run_edit_volume_stream

    edits = read_table(spark, sf0001, "page_edits")
    edits.repartitionByRange(3, "edit_id").write.json(f"{scratch}/feed")
    # Land the files oldest first, in arrival order, as the stream expects.
    parts = sorted(f for f in os.listdir(f"{scratch}/feed") if f.startswith("part-"))
    for i, name in enumerate(parts):
        os.utime(f"{scratch}/feed/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    got = run_edit_volume_stream(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt",
                                 f"{scratch}/state", files_per_batch=1, fmt="json")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, edit_volume_per_user(spark, sf0001).collect()))
