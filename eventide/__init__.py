"""eventide: event-stream analytics on Spark DataFrames.

The library turns raw shop event feeds (a clickstream log, login messages
from a queue, a message topic of entities, text lines, an edit feed, a
counter feed and an agent table) into leaderboards, alerts, windowed and
running aggregates, lateness classifications and mirrored tables.

Every operator is a plain function from DataFrames to a DataFrame, so the
same code runs in a batch job and inside a streaming ``foreachBatch``.
"""

from eventide.session import configure_session, scratch_root

__all__ = ["configure_session", "scratch_root"]
