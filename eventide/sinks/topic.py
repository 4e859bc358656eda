"""Publish messages: to a broker through Spark's Kafka writer when one is
configured, otherwise as topic-shaped parquet files (key, value, topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, *, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Write ``messages`` (with binary ``key`` and ``value`` and a ``topic``).

    ``kafka_options`` (for example ``{"kafka.bootstrap.servers": ...}``) sends
    them to a broker; it needs the Kafka connector on the classpath. With
    ``path`` the same columns land as parquet files, which a file-based
    topic reader consumes.
    """
    cols = messages.select("key", "value", "topic")
    if kafka_options:
        cols.write.format("kafka").options(**kafka_options).save()
    elif path is not None:
        cols.write.mode("append").parquet(path)
    else:
        raise ValueError("give a path or kafka_options")
