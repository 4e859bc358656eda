"""Encoded entities parse back to the decoded values."""

from __future__ import annotations

import json

import pytest

from eventide.functions.codec import decode_entities, decode_logins
from eventide.plans.entities import entity_decode, entity_json_encode, entity_publish


# Bodies made up for the test; those that are not exactly one JSON object are damaged on purpose.
@pytest.mark.parametrize("decode,column", [(decode_logins, "body"), (decode_entities, "value")])
def test_only_whole_objects_decode(spark, decode, column):
    good = ['{"id":"1"}', ' {"id":"1"} ', "{}", '{"id":"1","x":{"y":[1,{}]}}', '{"id":"]}"}', '{\n"id":"1"\n}']
    bad = ['{"id":"1"}]', '{"id":"1"}] xyz', '{"id":"1"}} x', '{"id":"1"}}', '{"id":"1"},{"id":"2"}', '{"id":"1"},"a":{}', '{"id":"1"}{}',
           '{"id":"1"} x', '{"id":"1"', '[{"id":"1"}]', "null", "1", "", " ", "{'id':'1'}", '{"id":"1"}],[{}', '{"id":"1"}},{"_":{}', None]
    rows = spark.createDataFrame([(text, text in good) for text in good + bad], f"{column} string, good boolean")
    assert [r[column] for r in decode(rows).where("is_valid != good").collect()] == []


def test_json_encode_round_trip(spark, odd):
    dec = {(r["topic"], r["partition"], r["offset"]): r for r in entity_decode(spark, odd).collect() if r["is_valid"]}
    enc = entity_json_encode(spark, odd).collect()
    assert len(enc) == len(dec)
    for r in enc:
        d = dec[(r["topic"], r["partition"], r["offset"])]
        obj = json.loads(r["json"])
        assert bytes(r["json_bytes"]).decode("utf-8") == r["json"]
        want = {k: d[k] for k in ("id", "message", "name", "create_time") if d[k] is not None}
        assert obj == want


def test_publish_messages_round_trip(spark, odd):
    dec = {(r["partition"], r["offset"]): r for r in entity_decode(spark, odd).collect()
           if r["is_valid"] and r["topic"] == "entity-sync"}
    out = entity_publish(spark, odd).collect()
    assert len(out) == len(dec)
    for r in out:
        d = dec[(r["src_partition"], r["src_offset"])]
        assert r["topic"] == "entity-out"
        assert bytes(r["key"]).decode("utf-8") == str(d["id"])
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert obj == {k: d[k] for k in ("create_time", "id", "message", "name") if d[k] is not None}
