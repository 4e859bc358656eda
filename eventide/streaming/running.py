"""Per-key running values over streams: one output row per input row, with
the per-key totals carried across micro-batches and restarts.

Within a batch the running values come from `running_aggregates` (bounded
even for a hot key); the carried per-key state is joined in and added. The
state holds one row per key, and a retried batch starts again from the state
of the batch before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordering import running_aggregates
from eventide.plans.logins import decoded_logins
from eventide.schemas import COUNTER_TICKS, LOGIN_MESSAGES
from eventide.session import configure_session
from eventide.streaming.logins import RedeliveryFilter
from eventide.streaming.state import VersionedTable, read_output, write_batch


def _add(a, b):
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


class _Job:
    def __init__(self, spark: SparkSession, output: str):
        self.spark = configure_session(spark)
        self.output = output

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def run(self, source: str, schema: T.StructType, checkpoint: str, files_per_batch: int | None = None):
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(self.process).trigger(availableNow=True).start().awaitTermination())
        return self


ROLLING_STATE = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("total", T.LongType()),
                              T.StructField("first_label", T.StringType())])
ROLLING_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.IntegerType()),
                            T.StructField("n", T.IntegerType()), T.StructField("running_sum", T.LongType()),
                            T.StructField("first_label", T.StringType())])


class RollingSumStream(_Job):
    """Running sum of ``n`` per key and the key's first label."""

    def __init__(self, spark, output, state_dir):
        super().__init__(spark, output)
        self.state = VersionedTable(spark, f"{state_dir}/totals", ROLLING_STATE)

    def _process(self, batch, batch_id):
        prior = self.state.latest_before(batch_id).select(
            F.col("key").alias("p_key"), F.col("total").alias("p_total"), F.col("first_label").alias("p_label"))
        run = running_aggregates(batch.select("seq", "key", "n", "label"), ["key"], ["seq"],
                                 {"run": ("sum", "n")})
        first = batch.groupBy("key").agg(F.min_by("label", "seq").alias("b_label"))
        out = (run.join(first, "key").join(prior, F.col("key") == F.col("p_key"), "left")
               .select("seq", "key", "n",
                       (F.col("run") + F.coalesce(F.col("p_total"), F.lit(0))).cast("long").alias("running_sum"),
                       F.coalesce(F.col("p_label"), F.col("b_label")).alias("first_label")))
        write_batch(out, self.output, batch_id)
        added = batch.groupBy("key").agg(F.sum(F.col("n").cast("long")).alias("add"),
                                         F.min_by("label", "seq").alias("b_label"))
        merged = (added.join(prior, F.col("key") == F.col("p_key"), "full")
                  .select(F.coalesce(F.col("key"), F.col("p_key")).alias("key"),
                          _add(F.col("p_total"), F.col("add")).cast("long").alias("total"),
                          F.coalesce(F.col("p_label"), F.col("b_label")).alias("first_label")))
        self.state.save(merged, batch_id)

    def result(self):
        return read_output(self.spark, self.output, ROLLING_OUT)


FLUSH_STATE = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("rows", T.LongType()),
                            T.StructField("open_sum", T.LongType())])
FLUSH_OUT = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("last_seq", T.LongType()),
                          T.StructField("count", T.LongType()), T.StructField("sum", T.LongType())])


class CountFlushStream(_Job):
    """Per key, emit (count, sum) of every run of ``threshold`` rows; runs may span batches.

    The state keeps, per key, the rows seen so far and the sum of the
    unfinished run (its size is ``rows mod threshold``).
    """

    def __init__(self, spark, output, state_dir, threshold: int):
        super().__init__(spark, output)
        self.t = threshold
        self.state = VersionedTable(spark, f"{state_dir}/runs", FLUSH_STATE)

    def _process(self, batch, batch_id):
        t = self.t
        prior = self.state.latest_before(batch_id).select(
            F.col("key").alias("p_key"), F.col("rows").alias("p_rows"), F.col("open_sum").alias("p_open"))
        numbered = running_aggregates(batch.select("seq", "key", "n"), ["key"], ["seq"], {"rn": ("count", None)})
        numbered = (numbered.join(prior, F.col("key") == F.col("p_key"), "left")
                    .withColumn("p_rows", F.coalesce(F.col("p_rows"), F.lit(0)))
                    .withColumn("p_open", F.coalesce(F.col("p_open"), F.lit(0)))
                    .withColumn("run", ((F.col("p_rows") + F.col("rn") - 1) / F.lit(t)).cast("long")))
        runs = numbered.groupBy("key", "run").agg(
            F.count(F.lit(1)).alias("cnt"), F.sum(F.col("n").cast("long")).alias("s"),
            F.max("seq").alias("last_seq"), F.first("p_rows").alias("p_rows"), F.first("p_open").alias("p_open"))
        # The run holding rows carried from earlier batches gets their count and sum.
        carried_run = (F.col("p_rows") / F.lit(t)).cast("long")
        carries = (F.col("run") == carried_run) & (F.col("p_rows") % t != 0)
        runs = (runs.withColumn("total_cnt", F.col("cnt") + F.when(carries, F.col("p_rows") % t).otherwise(0))
                .withColumn("total_sum", F.col("s") + F.when(carries, F.col("p_open")).otherwise(0))).persist()
        write_batch(runs.filter(F.col("total_cnt") == t).select(
            "key", "last_seq", F.col("total_cnt").cast("long").alias("count"),
            F.col("total_sum").cast("long").alias("sum")), self.output, batch_id)
        per_key = runs.groupBy("key").agg(
            (F.sum("cnt") + F.first("p_rows")).alias("rows"),
            F.max_by(F.when(F.col("total_cnt") < t, F.col("total_sum")).otherwise(F.lit(0)), "run")
            .alias("open_sum"))
        merged = (per_key.join(prior, F.col("key") == F.col("p_key"), "full")
                  .select(F.coalesce(F.col("key"), F.col("p_key")).alias("key"),
                          F.coalesce(F.col("rows"), F.col("p_rows")).cast("long").alias("rows"),
                          F.when(F.col("key").isNull(), F.col("p_open")).otherwise(F.col("open_sum"))
                          .cast("long").alias("open_sum")))
        self.state.save(merged, batch_id)
        runs.unpersist()

    def result(self):
        return read_output(self.spark, self.output, FLUSH_OUT)


AGE_STATE = T.StructType([T.StructField("address", T.StringType()), T.StructField("cnt", T.LongType()),
                          T.StructField("total", T.LongType()), T.StructField("lo", T.IntegerType()),
                          T.StructField("hi", T.IntegerType())])
AGE_OUT = T.StructType([T.StructField("delivery_seq", T.LongType()), T.StructField("address", T.StringType()),
                        T.StructField("age", T.IntegerType()), T.StructField("running_count", T.LongType()),
                        T.StructField("running_age", T.LongType()), T.StructField("running_min", T.IntegerType()),
                        T.StructField("running_max", T.IntegerType()), T.StructField("running_avg", T.DoubleType())])


class AddressAgeStream(_Job):
    """Running count, sum, min, max and average of age per login address.

    Redeliveries are dropped across batches first; addresses compare exactly
    and a null address is one group.
    """

    def __init__(self, spark, output, state_dir):
        super().__init__(spark, output)
        self.state = VersionedTable(spark, f"{state_dir}/ages", AGE_STATE)
        self.redeliveries = RedeliveryFilter(spark, state_dir)

    def _process(self, batch, batch_id):
        logins = decoded_logins(self.redeliveries.kept(batch, batch_id)).filter(F.col("is_valid"))
        prior = self.state.latest_before(batch_id).select(
            F.col("address").alias("p_addr"), F.col("cnt").alias("p_cnt"), F.col("total").alias("p_total"),
            F.col("lo").alias("p_lo"), F.col("hi").alias("p_hi"))
        run = running_aggregates(logins.select("delivery_seq", "address", "age"), ["address"], ["delivery_seq"],
                                 {"c": ("count", "age"), "s": ("sum", "age"), "lo": ("min", "age"),
                                  "hi": ("max", "age")}).persist()
        joined = run.join(prior, F.col("address").eqNullSafe(F.col("p_addr")), "left")
        cnt = (F.col("c") + F.coalesce(F.col("p_cnt"), F.lit(0))).cast("long")
        out = joined.select(
            "delivery_seq", "address", "age", cnt.alias("running_count"),
            _add(F.col("p_total"), F.col("s")).cast("long").alias("running_age"),
            F.least(F.col("p_lo"), F.col("lo")).cast("int").alias("running_min"),
            F.greatest(F.col("p_hi"), F.col("hi")).cast("int").alias("running_max"))
        out = out.withColumn("running_avg", F.when(F.col("running_count") > 0,
                                                   F.col("running_age").cast("double") / F.col("running_count")))
        write_batch(out, self.output, batch_id)
        added = logins.groupBy("address").agg(F.count("age").alias("c"), F.sum("age").alias("s"),
                                              F.min("age").alias("lo"), F.max("age").alias("hi"))
        merged = (added.join(prior, F.col("address").eqNullSafe(F.col("p_addr")), "full")
                  .select(F.when(F.col("p_addr").isNotNull() | F.col("c").isNull(), F.col("p_addr"))
                          .otherwise(F.col("address")).alias("address"),
                          (F.coalesce(F.col("c"), F.lit(0)) + F.coalesce(F.col("p_cnt"), F.lit(0))).cast("long")
                          .alias("cnt"),
                          _add(F.col("p_total"), F.col("s")).cast("long").alias("total"),
                          F.least(F.col("p_lo"), F.col("lo")).cast("int").alias("lo"),
                          F.greatest(F.col("p_hi"), F.col("hi")).cast("int").alias("hi")))
        self.state.save(merged, batch_id)
        self.redeliveries.commit(batch, batch_id)
        run.unpersist()

    def result(self):
        return read_output(self.spark, self.output, AGE_OUT)


def run_rolling_sum_stream(spark, source, output, checkpoint, state_dir, *, files_per_batch=None):
    return RollingSumStream(spark, output, state_dir).run(source, COUNTER_TICKS, checkpoint, files_per_batch)


def run_count_flush_stream(spark, source, output, checkpoint, state_dir, threshold, *, files_per_batch=None):
    return CountFlushStream(spark, output, state_dir, threshold).run(source, COUNTER_TICKS, checkpoint,
                                                                     files_per_batch)


def run_address_age_stream(spark, source, output, checkpoint, state_dir, *, files_per_batch=None):
    return AddressAgeStream(spark, output, state_dir).run(source, LOGIN_MESSAGES, checkpoint, files_per_batch)
