"""The lateness stream puts every record in exactly one of its two outputs."""

from __future__ import annotations

import os
from itertools import pairwise

from eventide.plans.entities import late_event_router, threshold_panes
from eventide.schemas import TOPIC_MESSAGES
from eventide.streaming.lateness import ThresholdPanesStream, run_late_event_router_stream
from oracle import spark_rows


def test_outputs_are_disjoint_and_complete(spark, tmp_path):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    table = spark.read.parquet(f"{base}/entity_messages.parquet")
    source, main, side, checkpoint, state = (str(tmp_path / d) for d in ("source", "main", "side", "checkpoint", "state"))
    table.coalesce(1).write.parquet(source)
    job = run_late_event_router_stream(spark, source, main, side, checkpoint, state)
    columns, routed = spark_rows(job.routed())
    want_columns, want = spark_rows(late_event_router(spark, base))
    assert columns == want_columns and sorted(map(repr, routed)) == sorted(map(repr, want))
    accepted, late = job.accepted(), job.side_output()
    assert accepted.where("status = 'too_late'").count() == 0
    assert late.count() > 0 and accepted.count() + late.count() == len(want)


def test_panes_that_span_batches_and_retries(spark, tmp_path):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    table = spark.read.parquet(f"{base}/entity_messages.parquet").where("topic = 'entity-timed'").orderBy("timestamp", "partition", "offset").toPandas()
    cuts = [0, 1, 2, len(table) // 3, len(table) // 3 + 5, len(table)]
    for number, (start, end) in enumerate(pairwise(cuts)):
        batch = spark.createDataFrame(table.iloc[start:end], TOPIC_MESSAGES)
        for _ in range(1 + number % 2):  # every other batch is retried after a restart
            job = ThresholdPanesStream(spark, *(str(tmp_path / d) for d in ("panes", "late", "state")))
            job.process(batch, number)
    columns, found = spark_rows(job.panes())
    want_columns, want = spark_rows(threshold_panes(spark, base))
    assert columns == want_columns and sorted(map(repr, found)) == sorted(map(repr, want)) and found
