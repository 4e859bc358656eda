"""Small hand-made inputs whose expected outputs follow from the jobs' rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.mail import is_valid_mail, resolve_recipient
from eventide.functions.tokens import SPACE, java_split
from eventide.plans.behavior import rank_hot_items
from eventide.plans.counters import flush_counts, rolling_sums
from eventide.plans.logins import new_location_alerts
from eventide.plans.text import count_words


def java_split_model(text: str, sep: str = " ") -> list[str]:
    """Reference model of Java's String.split with a literal one-char separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_of_the_sample_lines(spark):
    lines = spark.createDataFrame(
        [(" Who is there ? ",), (" I think I hear them. Stand, ho ! Who is there ? ",)], "value string")
    got = {r["word"]: r["count"] for r in count_words(lines).collect()}
    assert sum(got.values()) == 18 and len(got) == 12
    for w in ["", "Who", "is", "there", "?", "I"]:
        assert got[w] == 2
    for w in ["think", "hear", "them.", "Stand,", "ho", "!"]:
        assert got[w] == 1


def test_tokenizer_matches_java_split_on_edges(spark):
    # Made-up lines covering leading, inner and trailing separators.
    cases = ["", " ", "   ", "a", "a ", " a", "a  b", "  a  b  ", "a\tb c", "中 文  ", "x　y z", "a b\n"]
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    got = [r[0] for r in df.select(java_split(F.col("value"), SPACE)).collect()]
    assert got == [java_split_model(c) for c in cases]


def test_running_sum_and_first_label(spark):
    rows = [(1, 1, 2, "a"), (2, 2, 4, "b"), (3, 1, 3, "c"), (4, 1, 4, "d"), (5, 2, 3, "e")]
    df = spark.createDataFrame(rows, "seq long, key int, n int, label string")
    got = sorted((r["seq"], r["running_sum"], r["first_label"]) for r in rolling_sums(df).collect())
    assert got == [(1, 2, "a"), (2, 4, "b"), (3, 5, "a"), (4, 9, "a"), (5, 7, "b")]


def test_count_and_flush_every_two(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])], "seq long, key int, n int")
    got = sorted((r["count"], r["sum"]) for r in flush_counts(df, threshold=2).collect())
    assert got == [(2, 8), (2, 11)]
    one = flush_counts(df, threshold=1).collect()
    assert sorted(r["sum"] for r in one) == [2, 3, 4, 5, 7]


def test_top_three_items_in_every_window_of_a_slot(spark):
    base = 1_772_409_600  # a whole hour, in epoch seconds
    rows, seq = [], 0
    for item, n, behavior in [(7, 3, "pv"), (5, 2, "pv"), (9, 2, "pv"), (3, 1, "pv"), (1, 4, "buy")]:
        for _ in range(n):
            seq += 1
            rows.append((seq, 1, item, 1, behavior, base + seq))
    df = spark.createDataFrame(rows, "seq long, user_id long, item_id long, category_id int, behavior string, ts_sec long")
    got = rank_hot_items(df).collect()
    assert len(got) == 36
    for w in {r["window_end"] for r in got}:
        ranked = sorted((r["rank"], r["item_id"]) for r in got if r["window_end"] == w)
        assert [i for _, i in ranked] == [7, 5, 9]


def test_new_location_rule(spark):
    history = spark.createDataFrame(
        [("h1", "u1", "A", None, dt.datetime(2026, 1, 1)), ("h2", "u1", "B", None, dt.datetime(2026, 1, 2)),
         ("h3", "u2", "A", None, dt.datetime(2026, 1, 3)), ("h4", "u3", None, None, dt.datetime(2026, 1, 4))],
        "id string, user_id string, address string, ip string, login_time timestamp")
    cases = [("l1", "u1", "A", False), ("l2", "u1", "C", True), ("l6", "u1", "C", True), ("h2", "u1", "B", True),
             ("h3", "u2", "A", False), ("l3", "u9", "A", False), ("l4", "u3", None, False),
             ("l5", "u1", None, True), (None, "u2", "B", True)]
    logins = spark.createDataFrame(
        [(i, lid, u, a, None, None) for i, (lid, u, a, _) in enumerate(cases)],
        "delivery_seq long, id string, user_id string, address string, login_time timestamp, email string")
    alerted = {r["delivery_seq"] for r in new_location_alerts(logins, history).collect()}
    assert alerted == {i for i, c in enumerate(cases) if c[3]}


def test_recipients(spark):
    cases = [(None, "alerts@example.org", True), ("", "alerts@example.org", True),
             ("a.b@example.org", "a.b@example.org", True), (" ", " ", False), ("a@example", "a@example", False),
             ("a..b@example.org", "a..b@example.org", False), ("x a@example.org", "x a@example.org", False),
             ("a@b-.org", "a@b-.org", False), ("a@b.org\n", "a@b.org\n", False)]
    df = spark.createDataFrame([(c[0],) for c in cases], "email string")
    rec = resolve_recipient(F.col("email"))
    got = [(r[0], r[1]) for r in df.select(rec, is_valid_mail(rec)).collect()]
    assert got == [(c[1], c[2]) for c in cases]
