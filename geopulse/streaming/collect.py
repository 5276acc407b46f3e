"""The collector: forward accepted feed lines to the message topic.

The topic has a broker's columns, so the indexer reads it like a broker's. A
folder has no broker to number its messages, though: ``offset`` is the microsecond
at which a line was received. Lines of one microsecond share it, and the indexer
orders them by their text, whatever batch they came in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.config import TRACKED_TAGS
from geopulse.operators.feed import accept_lines, to_topic_payload
from geopulse.sources.sinks import publish_topic


# Names under which a micro-batch reports its counts.
RECEIVED, FORWARDED = "received", "forwarded"


def collect_messages(
    feed: DataFrame, tags: Sequence[str] = TRACKED_TAGS, languages: Sequence[str] = ("en",), topic: str = "posts"
) -> DataFrame:
    """Accepted feed lines as messages of ``topic``; the same code for a stream or a backfill."""
    return to_topic_payload(accept_lines(feed, tags, languages)).withColumns(
        {
            "key": F.lit(None).cast("binary"),
            "topic": F.lit(topic),
            "partition": F.lit(0),
            "offset": F.unix_micros("received_at"),
            "timestamp": F.col("received_at"),
        }
    )


def collect_stream(
    feed: DataFrame,
    topic_folder: str,
    checkpoint: str,
    tags: Sequence[str] = TRACKED_TAGS,
    languages: Sequence[str] = ("en",),
    trigger: str | None = None,
) -> StreamingQuery:
    """Start the collector: a stateless append-only stream with no shuffle.

    The file sink logs every committed batch next to the data, and the
    checkpoint logs the input it consumed, so a restart neither skips nor
    repeats lines.
    """
    trig = {"availableNow": True} if trigger is None else {"processingTime": trigger}
    count = F.count(F.lit(1)).alias("n")
    accepted = collect_messages(feed.observe(RECEIVED, count), tags, languages).observe(FORWARDED, count)
    return publish_topic(accepted, topic_folder, checkpoint, trig)


def report_batches(query: StreamingQuery, every: float = 5) -> None:
    """Print the collector's lines and messages of each micro-batch until it ends."""
    reported, ended = -1, False
    while not ended:
        ended = query.awaitTermination(every)
        for progress in query.recentProgress:
            counts = progress["observedMetrics"]
            if progress["batchId"] > reported and progress["numInputRows"]:
                reported = progress["batchId"]
                print(f"batch {reported}: {counts[RECEIVED]['n']} lines, {counts[FORWARDED]['n']} forwarded", flush=True)
