"""Grouped sums kept by Spark's own streaming state store.

The odd-id sums of the sync topic are a plain grouped aggregation, so the
stream uses Structured Streaming's stateful aggregation in update mode: each
micro-batch emits the groups it changed, the state lives in the checkpoint,
and a restart continues from it. The per-batch updates are written under the
batch id, and the current result is the latest update of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.entities import SYNC_TOPIC, decoded
from eventide.streaming.state import read_output, write_batch


def run_odd_id_sums_stream(stream: DataFrame, output: str, checkpoint: str, topic: str = SYNC_TOPIC):
    """Sum ids per odd id over a topic stream; updates written per batch."""
    rows = decoded(stream.filter(F.col("topic") == topic)).filter(F.col("is_valid"))
    sums = (rows.filter(F.col("id") % 2 != 0).groupBy("id")
            .agg(F.sum(F.col("id").cast("long")).alias("id_sum"), F.count(F.lit(1)).alias("rows")))

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("updated_in", F.lit(batch_id).cast("long")), output, batch_id)

    query = (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(save).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest_sums(spark: SparkSession, output: str) -> DataFrame:
    """The current sums: for each id, its row from the latest batch that updated it."""
    updates = read_output(spark, output)
    newest = Window.partitionBy("id").orderBy(F.col("updated_in").desc())
    return (updates.withColumn("__r", F.row_number().over(newest)).filter(F.col("__r") == 1)
            .select("id", "id_sum", "rows"))
