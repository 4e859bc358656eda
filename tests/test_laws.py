"""Invariants that tie results to each other and to their input."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import agents, behavior, counters, entities, logins, text
from eventide.plans.behavior import count_item_windows
from eventide.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_leaderboard_is_the_head_of_the_counts(spark, odd):
    counts = behavior.item_view_counts(spark, odd)
    w = Window.partitionBy("window_end").orderBy(F.col("view_count").desc(), F.col("item_id").asc())
    head = counts.withColumn("rank", F.row_number().over(w)).filter("rank <= 3").select(
        "window_start", "window_end", F.col("rank").cast("int"), "item_id", "view_count")
    assert rows(head) == rows(behavior.hot_items(spark, odd))
    pv = behavior.hot_items_by_behavior(spark, odd).filter("behavior = 'pv'").drop("behavior")
    assert rows(pv) == rows(behavior.hot_items(spark, odd))
    pv_counts = behavior.item_behavior_counts(spark, odd).filter("pv > 0").select(
        "window_start", "window_end", "item_id", F.col("pv").alias("view_count"))
    assert rows(pv_counts) == rows(counts)


def test_no_view_is_dropped_when_arrival_follows_event_time(spark, odd):
    lines = read_table(spark, odd, "user_behavior")
    ordered = lines.withColumn("seq", F.row_number().over(Window.orderBy("ts_sec", "seq")).cast("long"))
    views = ordered.filter("behavior = 'pv'").count()
    total = count_item_windows(ordered).agg(F.sum("view_count")).first()[0]
    assert total == 12 * views


def test_token_counts_add_up(spark, odd):
    assert text.batch_word_count(spark, odd).agg(F.sum("count")).first()[0] == text.line_tokens(spark, odd).count()


def test_last_running_sum_is_the_key_total(spark, odd):
    run = counters.rolling_sum(spark, odd)
    last = run.withColumn("r", F.row_number().over(Window.partitionBy("key").orderBy(F.col("seq").desc()))) \
        .filter("r = 1").select("key", "running_sum")
    totals = read_table(spark, odd, "counter_ticks").groupBy("key").agg(F.sum("n").cast("long").alias("running_sum"))
    assert rows(last) == rows(totals)
    top = counters.resumable_window_counts(spark, odd).agg(F.max("running_total")).first()[0]
    assert top == read_table(spark, odd, "counter_ticks").count()


def test_router_outputs_partition_the_records(spark, odd):
    routed = entities.late_event_router(spark, odd)
    side = entities.late_side_output(spark, odd)
    accepted = routed.filter("status <> 'too_late'")
    keys = [(r["partition"], r["offset"]) for r in accepted.union(
        routed.filter("status = 'too_late'")).select("partition", "offset").collect()]
    assert len(keys) == len(set(keys)) == routed.count()
    assert side.count() == routed.filter("status = 'too_late'").count()
    trace = entities.watermark_trace(spark, odd).collect()
    msgs = {(r["partition"], r["offset"]): r["timestamp"] for r in
            read_table(spark, odd, "entity_messages").filter("topic = 'entity-timed'")
            .select("partition", "offset", "timestamp").collect()}
    ordered = sorted(trace, key=lambda r: (msgs[(r["partition"], r["offset"])], r["partition"], r["offset"]))
    maxes = [r["max_ms"] for r in ordered]
    assert maxes == sorted(maxes)


def test_topic_offsets_have_no_gaps(spark, odd):
    for r in entities.topic_partition_positions(spark, odd).collect():
        assert r["messages"] == r["next_offset"] - r["first_offset"]


def test_running_age_never_decreases(spark, odd):
    run = logins.login_address_running_age(spark, odd).collect()
    by_addr = defaultdict(list)
    for r in sorted(run, key=lambda r: r["delivery_seq"]):
        if r["running_age"] is not None:
            by_addr[r["address"]].append(r["running_age"])
    assert all(v == sorted(v) for v in by_addr.values())


def test_subtree_sizes_agree_with_roots(spark, odd):
    roots = {r["id"]: r for r in agents.agent_tree_roots(spark, odd).collect()}
    sizes = {r["id"]: r for r in agents.agent_subtree_sizes(spark, odd).collect()}
    parent = {r["id"]: r["parent_id"] for r in read_table(spark, odd, "agents").collect()}
    kids = defaultdict(list)
    for a, p in parent.items():
        if p in parent and p != a:
            kids[p].append(a)
    for a, r in roots.items():
        if r["status"] != "cycle":
            assert sizes[a]["descendants"] == sum(1 + sizes[c]["descendants"] for c in kids[a])
    root_ids = [a for a, r in roots.items() if r["status"] == "root"]
    covered = sum(sizes[a]["descendants"] + 1 for a in root_ids)
    assert covered == sum(1 for r in roots.values() if r["status"] in ("ok", "root"))
    for a, r in roots.items():
        if r["status"] == "ok":
            assert roots[r["root_id"]]["status"] == "root"
