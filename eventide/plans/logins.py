"""Login jobs: decode queue messages, drop redeliveries, alert on logins from
places a user has not logged in from, and the alert job's side reports.

The alert rule. Let H be the recorded logins of the login's user, minus the
login's own record (matched by id). The login alerts when its user id is not
null, H is not empty, and no row of H has the login's address (null equals
null). The source job queried the history table once per login; here the
history is reduced to two profiles,

* per user: number of records and of distinct places;
* per (user, address): number of records,

and every login is answered with equi-joins against them plus one join on
its own id. No join emits more rows than there are logins, whatever the
size of a user's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import decode_logins
from eventide.functions.mail import FALLBACK_RECIPIENT, is_valid_mail, resolve_recipient
from eventide.operators.ordering import running_aggregates
from eventide.operators.windows import floor_div, ms_to_ts, ts_to_ms
from eventide.sources.tables import read_table

# Redeliveries of a message id are recognised within this horizon.
REDELIVERY_HORIZON_MS = 60 * 60 * 1000
# The alert job analyses logins in 3-second batches.
LOGIN_BATCH_MS = 3000
LOGIN_FIELDS = ["id", "user_id", "address", "login_time", "email", "ip", "age"]


def drop_redeliveries(messages: DataFrame, horizon_ms: int = REDELIVERY_HORIZON_MS) -> DataFrame:
    """Keep deliveries whose correlation id was not delivered in the preceding horizon.

    A delivery is dropped when an earlier delivery (by ``delivery_seq``,
    dropped or not) has the same non-null correlation id and was delivered at
    most ``horizon_ms`` before it. Messages without an id always pass.
    """
    with_id = messages.filter(F.col("correlation_id").isNotNull())
    without_id = messages.filter(F.col("correlation_id").isNull())
    prior = running_aggregates(
        with_id.withColumn("__delivered_us", F.unix_micros(F.col("delivered_at"))),
        ["correlation_id"], ["delivery_seq"], {"__prev_us": ("max", "__delivered_us")}, inclusive=False)
    kept = prior.filter(F.col("__prev_us").isNull()
                        | (F.col("__delivered_us") - F.col("__prev_us") > F.lit(horizon_ms * 1000)))
    return kept.drop("__delivered_us", "__prev_us").unionByName(without_id)


def decoded_logins(messages: DataFrame) -> DataFrame:
    """Every delivery with ``is_valid`` and its login fields (null when invalid)."""
    return decode_logins(messages).select("delivery_seq", "correlation_id", "delivered_at", "body",
                                          "is_valid", *LOGIN_FIELDS)


def logins(messages: DataFrame) -> DataFrame:
    """Logins the alert job analyses: redeliveries dropped, valid bodies only."""
    return decoded_logins(drop_redeliveries(messages)).filter(F.col("is_valid"))


def quarantined_bodies(messages: DataFrame) -> DataFrame:
    """Deliveries whose body is not a JSON object, with the raw text."""
    return decoded_logins(messages).filter(~F.col("is_valid")).select(
        "delivery_seq", "correlation_id", "delivered_at", "body")


def _one_if(cond):
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def with_history_counts(logins_df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the profile counts each alert decision needs.

    ``history_rows``: records of the login's user; ``other_rows``: those
    without the login's own record; ``other_places``: distinct addresses of
    the other rows; ``same_place_rows``: other rows at the login's address.
    """
    hist = history.select("id", "user_id", "address").filter(F.col("user_id").isNotNull())
    per_place = hist.groupBy("user_id", "address").agg(F.count(F.lit(1)).alias("place_rows"))
    per_user = per_place.groupBy("user_id").agg(F.sum("place_rows").alias("user_rows"),
                                                F.count(F.lit(1)).alias("user_places"))
    # Each history record with the number of records sharing its user and place.
    own = (hist.alias("h").join(per_place.alias("p"),
                                (F.col("h.user_id") == F.col("p.user_id"))
                                & F.col("h.address").eqNullSafe(F.col("p.address")))
           .select(F.col("h.id").alias("own_id"), F.col("h.user_id").alias("own_user"),
                   F.col("h.address").alias("own_address"), F.col("p.place_rows").alias("own_place_rows")))

    lg = logins_df.alias("l")
    joined = (lg.join(own, F.col("l.id") == F.col("own_id"), "left")
              .join(per_user.alias("u"), F.col("l.user_id") == F.col("u.user_id"), "left")
              .join(per_place.alias("a"), (F.col("l.user_id") == F.col("a.user_id"))
                    & F.col("l.address").eqNullSafe(F.col("a.address")), "left"))
    own_in = F.coalesce(F.col("own_user") == F.col("l.user_id"), F.lit(False))
    history_rows = F.coalesce(F.col("u.user_rows"), F.lit(0)).cast("long")
    return joined.select(
        "l.*",
        history_rows.alias("history_rows"),
        (history_rows - _one_if(own_in)).cast("long").alias("other_rows"),
        (F.coalesce(F.col("u.user_places"), F.lit(0))
         - _one_if(own_in & (F.col("own_place_rows") == 1))).cast("long").alias("other_places"),
        (F.coalesce(F.col("a.place_rows"), F.lit(0))
         - _one_if(own_in & F.col("own_address").eqNullSafe(F.col("l.address")))).cast("long")
        .alias("same_place_rows"))


def new_location_alerts(logins_df: DataFrame, history: DataFrame,
                        fallback: str = FALLBACK_RECIPIENT) -> DataFrame:
    """Outbox rows for logins from a place absent from the user's other records."""
    counted = with_history_counts(logins_df, history)
    alerts = counted.filter(F.col("user_id").isNotNull() & (F.col("other_rows") > 0)
                            & (F.col("same_place_rows") == 0))
    recipient = resolve_recipient(F.col("email"), fallback)
    place = F.coalesce(F.col("address"), F.lit("an unknown place"))
    when = F.coalesce(F.date_format("login_time", "yyyy-MM-dd HH:mm:ss 'UTC'"), F.lit("an unknown time"))
    message = F.concat(F.lit("New login location: "), place, F.lit(" at "), when,
                       F.lit(". If this was not you, please secure your account."))
    return alerts.select("delivery_seq", F.col("id").alias("login_id"), "user_id", "address", "login_time",
                         recipient.alias("recipient"), is_valid_mail(recipient).alias("recipient_valid"),
                         message.alias("message"))


def login_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "login_messages")
    return decoded_logins(msgs).select("delivery_seq", "is_valid", *LOGIN_FIELDS)


def login_message_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "login_messages")
    return drop_redeliveries(msgs).select("delivery_seq", "correlation_id", "body", "delivered_at")


def login_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox of new-location alerts over the landed queue and history table."""
    msgs = read_table(spark, base_dir, "login_messages")
    history = read_table(spark, base_dir, "login_history")
    return new_location_alerts(logins(msgs), history)


def login_history_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "login_messages")
    history = read_table(spark, base_dir, "login_history")
    counted = with_history_counts(logins(msgs), history)
    return counted.select("delivery_seq", F.col("id").alias("login_id"), "user_id",
                          "history_rows", "other_rows", "other_places")


def login_timelines(history: DataFrame) -> DataFrame:
    """Each user's recorded logins, newest first (ties by id)."""
    rows = history.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.struct((-F.unix_micros("login_time")).alias("k"), F.col("id").alias("i"),
                            F.struct("login_time", "id", "address", "ip").alias("r")).alias("e"))
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"),
                                           F.sort_array(F.collect_list("e")).alias("es"))
    return per_user.select("user_id", "login_count", F.transform("es", lambda e: e["r"]).alias("logins"))


def user_login_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_timelines(read_table(spark, base_dir, "login_history"))


def recipient_check(spark: SparkSession, base_dir: str) -> DataFrame:
    dec = decoded_logins(read_table(spark, base_dir, "login_messages")).filter(F.col("is_valid"))
    recipient = resolve_recipient(F.col("email"))
    return dec.select("delivery_seq", "email", recipient.alias("recipient"),
                      is_valid_mail(recipient).alias("recipient_valid"))


def running_age(logins_df: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Running count, sum, min and max of age per address in delivery order.

    ``messages``, the raw deliveries the logins came from, sizes the arrival
    buckets cheaply when given.
    """
    return running_aggregates(
        logins_df.select("delivery_seq", "address", "age"), ["address"], ["delivery_seq"],
        {"running_count": ("count", "age"), "running_age": ("sum", "age"),
         "running_min": ("min", "age"), "running_max": ("max", "age")},
        stats_from=None if messages is None else messages.select("delivery_seq"))


def login_address_running_age(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "login_messages")
    run = running_age(logins(msgs), msgs)
    return run.select("delivery_seq", "address", "age", F.col("running_age").cast("long"))


def address_running_age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = read_table(spark, base_dir, "login_messages")
    run = running_age(logins(msgs), msgs)
    avg = F.when(F.col("running_count") > 0, F.col("running_age").cast("double") / F.col("running_count"))
    return run.select("delivery_seq", "address", "age", F.col("running_count").cast("long"),
                      F.col("running_min").cast("int"), F.col("running_max").cast("int"),
                      avg.alias("running_avg"))


def login_batch_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    lg = logins(read_table(spark, base_dir, "login_messages"))
    start = floor_div(ts_to_ms(F.col("delivered_at")), LOGIN_BATCH_MS) * F.lit(LOGIN_BATCH_MS)
    per = lg.groupBy(start.alias("start_ms")).agg(F.count(F.lit(1)).alias("logins"))
    return per.select(ms_to_ts(F.col("start_ms")).alias("window_start"),
                      ms_to_ts(F.col("start_ms") + F.lit(LOGIN_BATCH_MS)).alias("window_end"), "logins")


def run_login_decode_job(spark: SparkSession, base_dir: str, output: str, quarantine: str) -> None:
    """Write decoded logins to ``output`` and bodies that do not decode, raw text kept, to ``quarantine``."""
    msgs = read_table(spark, base_dir, "login_messages")
    decoded_logins(msgs).filter(F.col("is_valid")).select("delivery_seq", *LOGIN_FIELDS) \
        .write.parquet(output)
    quarantined_bodies(msgs).write.parquet(quarantine)


def run_login_monitor_job(spark: SparkSession, base_dir: str, outbox: str, quarantine: str) -> None:
    """Write one outbox row per alert (no mail is sent) and quarantine undecodable bodies."""
    msgs = read_table(spark, base_dir, "login_messages")
    history = read_table(spark, base_dir, "login_history")
    new_location_alerts(logins(msgs), history).write.parquet(outbox)
    quarantined_bodies(drop_redeliveries(msgs)).write.parquet(quarantine)


def placed_logins(messages: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Decoded logins that have a user, a place and a time.

    Conditions on fields that are not stored yet decode the body again, each by
    itself. A caller that persists the decoded messages can pass them as ``decoded``.
    """
    decoded = decoded_logins(messages) if decoded is None else decoded
    return decoded.filter(F.col("is_valid")).select(
        "delivery_seq", F.col("id").alias("login_id"), "user_id", "address", "login_time").dropna(subset=["user_id", "address", "login_time"])


def place_changes(logins_df: DataFrame, within_sec: int = 60 * 60) -> DataFrame:
    """Logins from another place than the same user's previous one, at most ``within_sec`` before or after it."""
    followed = running_aggregates(logins_df, ["user_id"], ["delivery_seq"], {"previous_seq": ("max", "delivery_seq")}, inclusive=False)
    previous = logins_df.select(F.col("delivery_seq").alias("previous_seq"), F.col("address").alias("previous_address"),
                                F.col("login_time").alias("previous_time"))
    apart = F.abs(F.unix_micros("login_time") - F.unix_micros("previous_time"))
    return (followed.join(previous, "previous_seq").where((F.col("address") != F.col("previous_address")) & (apart <= within_sec * 1_000_000))
            .select(*logins_df.columns, "previous_seq", "previous_address", "previous_time"))


def account_takeover_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins that may come from a stolen account; `streaming.takeover` is the live form."""
    return place_changes(placed_logins(drop_redeliveries(read_table(spark, base_dir, "login_messages"))))
