"""Command-line entry points for spark-submit.

    python -m netpulse bronze-stream --topic T --bronze B --checkpoint C
    python -m netpulse silver-stream --bronze B --silver S --checkpoint C
    python -m netpulse traceroute-stream --topic T --silver S --checkpoint C
    python -m netpulse named-layers --topic T --database D --folder F [--bronze-format orc]
    python -m netpulse gold-refresh --silver S --gold G
    python -m netpulse merge-late --fact F --late-raw L [--name N]
    python -m netpulse restatement --fact F --name N --out O
    python -m netpulse compact-fact --fact F --out O
    python -m netpulse fact-stream --raw R --fact F --checkpoint C
    python -m netpulse report NAME --data D --out O

Streams run until stopped unless ``--available-now`` is given.  Jobs that read
a topic take ``--kafka-option NAME=VALUE`` (repeatable) to read it from Kafka
instead of a folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from netpulse.operators.silver import refine
from netpulse.plans import batch, feed
from netpulse.plans.gold_tables import compact_fact, merge_into_fact, pinned_silver, refresh_gold, restatement
from netpulse.plans.named_layers import build_named_layers
from netpulse.streaming.fact import start_fact_stream
from netpulse.streaming.jobs import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    start_bronze_stream,
    start_silver_stream,
    start_traceroute_stream,
)

# Helpers of the report modules that are inputs, not reports.
_NOT_REPORTS = {"raw", "silver_rows"}


def _reports() -> dict:
    found = {}
    for module in (batch, feed):
        for name in dir(module):
            fn = getattr(module, name)
            defined_here = callable(fn) and getattr(fn, "__module__", None) == module.__name__
            if defined_here and not name.startswith("_") and name not in _NOT_REPORTS:
                found[name] = fn
    return found


REPORTS = _reports()


def _trigger(args) -> str:
    return AVAILABLE_NOW if args.available_now else args.trigger


def _topic_source(args) -> dict:
    """Arguments that say where a topic is: in a folder, or in Kafka if options for it are given."""
    options = dict(option.split("=", 1) for option in args.kafka_option)
    return {"topic_format": "kafka", "kafka_options": {"subscribe": args.topic, **options}} if options else {}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="netpulse")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("bronze-stream", help="topic records -> bronze")
    b.add_argument("--topic", required=True)
    b.add_argument("--bronze", required=True)
    b.add_argument("--checkpoint", required=True)
    b.add_argument("--quarantine")
    b.add_argument("--max-files-per-trigger", type=int)

    s = sub.add_parser("silver-stream", help="tail bronze -> silver")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--tz", default="UTC")

    t = sub.add_parser("traceroute-stream", help="topic records -> one row per traceroute packet")
    t.add_argument("--topic", required=True)
    t.add_argument("--silver", required=True)
    t.add_argument("--checkpoint", required=True)

    n = sub.add_parser("named-layers", help="fill all layers as named tables from the topic")
    n.add_argument("--topic", required=True)
    n.add_argument("--database", required=True)
    n.add_argument("--folder", required=True, help="a new folder for the tables' files")
    n.add_argument("--bronze-format", default="parquet")

    for p in (b, t, n):
        p.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE")

    f = sub.add_parser("fact-stream", help="raw rows -> hourly fact, kept current")
    f.add_argument("--raw", required=True)
    f.add_argument("--fact", required=True)
    f.add_argument("--checkpoint", required=True)

    for p in (b, s, t, f):
        p.add_argument("--trigger", default=DEFAULT_TRIGGER)
        p.add_argument("--available-now", action="store_true")

    g = sub.add_parser("gold-refresh", help="rebuild the four gold tables from silver")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)

    m = sub.add_parser("merge-late", help="merge late raw rows into a stored fact")
    m.add_argument("--fact", required=True)
    m.add_argument("--late-raw", required=True)
    m.add_argument("--name", help="of this merge; repeating it under the same name replaces what it wrote")

    x = sub.add_parser("restatement", help="write what a named merge of late rows changed in the fact")
    x.add_argument("--fact", required=True)
    x.add_argument("--name", required=True)
    x.add_argument("--out", required=True)

    c = sub.add_parser("compact-fact", help="fold the parts of a stored fact into a new table")
    c.add_argument("--fact", required=True)
    c.add_argument("--out", required=True)

    r = sub.add_parser("report", help="run a report over a data folder and write it as Parquet")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"netpulse-{args.command}").getOrCreate()

    if args.command == "bronze-stream":
        queries = start_bronze_stream(
            spark, args.topic, args.bronze, args.checkpoint, _trigger(args),
            quarantine_path=args.quarantine, max_files_per_trigger=args.max_files_per_trigger,
            **_topic_source(args),
        )
        for q in queries:
            q.awaitTermination()
    elif args.command == "silver-stream":
        query = start_silver_stream(spark, args.bronze, args.silver, args.checkpoint, _trigger(args), args.tz)
        query.awaitTermination()
    elif args.command == "traceroute-stream":
        start_traceroute_stream(
            spark, args.topic, args.silver, args.checkpoint, _trigger(args), **_topic_source(args)
        ).awaitTermination()
    elif args.command == "named-layers":
        build_named_layers(spark, args.topic, args.database, args.folder, args.bronze_format, **_topic_source(args))
    elif args.command == "fact-stream":
        start_fact_stream(spark, args.raw, args.fact, args.checkpoint, _trigger(args)).awaitTermination()
    elif args.command == "gold-refresh":
        refresh_gold(spark, pinned_silver(spark, args.silver), args.gold).show(truncate=False)
    elif args.command == "merge-late":
        merge_into_fact(args.fact, refine(spark.read.parquet(args.late_raw)), args.name)
    elif args.command == "restatement":
        restatement(spark, args.fact, args.name).write.mode("errorifexists").parquet(args.out)
    elif args.command == "compact-fact":
        compact_fact(spark, args.fact, args.out)
    elif args.command == "report":
        REPORTS[args.name](spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
