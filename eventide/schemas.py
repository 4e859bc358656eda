"""Fixed schemas of the raw feeds and of decoded records. Nothing is inferred."""

from pyspark.sql import types as T

# Clickstream log: one line per user action, arrival order in `seq`.
USER_BEHAVIOR = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("item_id", T.LongType(), False),
    T.StructField("category_id", T.IntegerType(), True),
    T.StructField("behavior", T.StringType(), True),
    T.StructField("ts_sec", T.LongType(), False),
])

# The five CSV fields of a behaviour line, in file order (no seq on the wire).
BEHAVIOR_CSV = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("item_id", T.LongType(), True),
    T.StructField("category_id", T.IntegerType(), True),
    T.StructField("behavior", T.StringType(), True),
    T.StructField("ts_sec", T.LongType(), True),
])

# Login messages as a queue delivers them.
LOGIN_MESSAGES = T.StructType([
    T.StructField("delivery_seq", T.LongType(), False),
    T.StructField("correlation_id", T.StringType(), True),
    T.StructField("body", T.StringType(), False),
    T.StructField("delivered_at", T.TimestampType(), False),
])

# The login records table that the alert job looks users up in.
LOGIN_HISTORY = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("ip", T.StringType(), True),
    T.StructField("login_time", T.TimestampType(), False),
])

# A message topic as a topic reader returns it.
TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestamp_type", T.IntegerType(), False),
])

# Named values beside a message, as a broker keeps them.
MESSAGE_HEADERS = T.StructField("headers", T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))

AGENTS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("parent_id", T.StringType(), True),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("ingest_ts", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

PAGE_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType(), False),
    T.StructField("ingest_ts", T.TimestampType(), False),
    T.StructField("event_ts", T.TimestampType(), False),
    T.StructField("user", T.StringType(), True),
    T.StructField("title", T.StringType(), False),
    T.StructField("byte_diff", T.IntegerType(), True),
    T.StructField("is_bot", T.BooleanType(), False),
    T.StructField("is_minor", T.BooleanType(), False),
    T.StructField("is_new", T.BooleanType(), False),
    T.StructField("summary", T.StringType(), True),
])

COUNTER_TICKS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ingest_ts", T.TimestampType(), False),
    T.StructField("key", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("n", T.IntegerType(), False),
])

EDIT_TRIGGERS = T.StructType([
    T.StructField("trigger_id", T.LongType(), False),
    T.StructField("read_until", T.TimestampType(), False),
    T.StructField("clock_ts", T.TimestampType(), False),
])

# JSON login as the producer writes it. Every field is read as text first so
# that a quoted number or an odd value never fails the whole record.
LOGIN_JSON = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("userId", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("loginTime", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("ip", T.StringType(), True),
    T.StructField("age", T.StringType(), True),
])

# JSON entity on the topic, again read as text and typed afterwards.
ENTITY_JSON = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("create_time", T.StringType(), True),
])

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "login_messages": LOGIN_MESSAGES,
    "login_history": LOGIN_HISTORY,
    "entity_messages": TOPIC_MESSAGES,
    "agents": AGENTS,
    "text_lines": TEXT_LINES,
    "page_edits": PAGE_EDITS,
    "counter_ticks": COUNTER_TICKS,
    "edit_triggers": EDIT_TRIGGERS,
}
