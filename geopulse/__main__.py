"""Run geopulse jobs and streams from the command line.

    python -m geopulse list
    python -m geopulse run dashboard_snapshot /data/landing --show 70
    python -m geopulse run merge_topic_into_store /data/landing --out /data/store/v2
    python -m geopulse collect /data/feed --topic /data/topic --checkpoint /data/checkpoints/collect
    python -m geopulse index /data/topic --store /data/store --checkpoint /data/checkpoints/index
    python -m geopulse panels /data/topic --panels /data/panels --now 2024-04-08T09:40:47Z --checkpoint /data/checkpoints/panels

``collect``, ``index`` and ``panels`` run until they are stopped, or with ``--once`` until
all that has landed is done; the same command carries on from the checkpoint.
``run`` writes the job's result as Parquet to ``--out`` (a new folder), or
prints ``--show`` rows. Spark settings come from ``spark-submit`` or the
environment as usual; streaming and store jobs need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from geopulse.config import INDEX_TRIGGER, TOTAL_REFRESH
from geopulse.plans import panels, reports, streams
from geopulse.session import use_utc
from geopulse.sources.store import DocumentStore
from geopulse.sources.tables import DOCUMENT_SCHEMA, FEED_SCHEMA, read_post_feed, read_topic, stream_folder
from geopulse.streaming import live
from geopulse.streaming.collect import collect_stream, report_batches
from geopulse.streaming.indexing import index_geo_stream

MODULES = (panels, reports, streams)


def jobs() -> dict:
    """Every job: a public function of (spark, tables_dir, ...) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            needed = [k for k, p in params.items() if p.default is p.empty]
            if needed == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forward accepted lines of the feed's files to the topic folder."""
    if args.parquet:
        feed = stream_folder(spark, args.feed, FEED_SCHEMA)
    else:
        feed = read_post_feed(spark, args.feed, streaming=True)
    report_batches(collect_stream(feed, args.topic, args.checkpoint, trigger=args.interval))


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index the topic, a folder or one of a broker, into the document store."""
    if args.bootstrap_servers:
        messages = read_topic(spark, args.topic, args.bootstrap_servers, starting=args.starting)
    else:
        messages = read_topic(spark, args.topic, folder=args.topic)
    index_geo_stream(messages, DocumentStore(args.store).create(spark), args.checkpoint, trigger=args.interval).awaitTermination()


def panels_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the dashboard's total and histogram current while the topic grows."""
    counts = f"{args.panels}/counts"
    stored = stream_folder(spark, args.documents, DOCUMENT_SCHEMA) if args.documents else None
    once = args.interval is None
    counting = live.live_panels_stream(
        read_topic(spark, args.topic, folder=args.topic), stored, counts, f"{args.checkpoint}/counts", None if once else TOTAL_REFRESH
    )
    if once:
        counting.awaitTermination()
    every = (None, None) if once else (TOTAL_REFRESH, live.HISTOGRAM_REFRESH)
    for query in live.panel_refresh_streams(spark, counts, f"{args.panels}/refreshed", f"{args.checkpoint}/refresh", args.now, *every):
        query.awaitTermination()


STREAMS = {"collect": collect, "index": index, "panels": panels_live}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and list or run a job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m geopulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    collector = sub.add_parser("collect", help="forward accepted feed lines to the topic")
    collector.add_argument("feed", help="folder where files of feed lines land")
    collector.add_argument("--parquet", action="store_true", help="the files are Parquet with columns value and received_at, not text")
    collector.add_argument("--topic", required=True, help="folder of the topic")
    indexer = sub.add_parser("index", help="index the topic into the document store")
    indexer.add_argument("topic", help="folder of the topic, or its name at the broker")
    indexer.add_argument("--bootstrap-servers", help="read the topic from this Kafka broker")
    indexer.add_argument("--starting", default="latest", help="where a new stream starts at the broker")
    indexer.add_argument("--store", required=True, help="folder of the document store")
    panel = sub.add_parser("panels", help="keep the dashboard's total and histogram current")
    panel.add_argument("topic", help="folder of the topic")
    panel.add_argument("--documents", help="folder of documents that were stored before the topic began")
    panel.add_argument("--panels", required=True, help="folder that the refreshed panels are written to")
    panel.add_argument("--now", required=True, help="moment that the panels look back from, as 2024-04-08T09:40:47Z; it stays with a checkpoint")
    for stream in (collector, indexer, panel):
        stream.add_argument("--checkpoint", required=True, help="folder with the stream's progress")
        when = stream.add_mutually_exclusive_group()
        when.add_argument("--interval", default=INDEX_TRIGGER, help="time between micro-batches")
        when.add_argument("--once", dest="interval", action="store_const", const=None, help="stop when all that has landed is done")
    args = parser.parse_args(argv)

    if args.command in STREAMS:
        spark = SparkSession.builder.appName(f"geopulse-{args.command}").getOrCreate()
        use_utc(spark)
        STREAMS[args.command](spark, args)
        return 0

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m geopulse list'", file=sys.stderr)
        return 2

    spark = SparkSession.builder.appName(f"geopulse-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
