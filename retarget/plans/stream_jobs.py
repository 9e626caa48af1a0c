"""Long-lived streaming jobs over the activity topic.

Each job subscribes to the topic (or a folder of message files), runs until
stopped, and resumes from its checkpoint after a restart.

Usage::

    spark-submit --py-files retarget.zip --packages <kafka connector> retarget/plans/stream_jobs.py \\
        targets --servers HOST:9092 --topic shop-activity --out PATH --checkpoint PATH
    spark-submit --py-files retarget.zip retarget/plans/stream_jobs.py archive \\
        --source parquet --path MESSAGES --out PATH --checkpoint PATH

Jobs: ``ingest`` (events and quarantine), ``distinct`` (de-duplicated feed),
``archive`` (raw lines), ``increment`` (history and pending), ``live`` (the
batch-local rule), ``targets`` (cross-batch targets), ``counts``, ``popular`` and
``persistent``.
"""

from __future__ import annotations

import argparse

from retarget.config import build_session
from retarget.streaming import aggregates, archive, ingest, targets
from retarget.streaming.sources import read_activity_stream


def start(job: str, messages, out: str, checkpoint: str, trigger: dict, extra_out: str | None = None,
          k: int | None = None, redelivery_window: str | None = None):
    """Start one streaming job on a stream of messages and return the query."""
    if job == "ingest":
        return ingest.ingest_messages(messages, out, extra_out or f"{out}-quarantine", checkpoint, trigger)
    if job == "distinct":
        return ingest.distinct_events(messages, out, checkpoint, trigger)
    if job == "archive":
        return archive.archive_stream(messages, out, checkpoint, trigger)
    if job == "increment":
        return archive.archive_with_increment(messages, out, extra_out or f"{out}-pending", checkpoint, trigger)
    if job == "live":
        return targets.stream_unconverted_messages(messages, out, checkpoint, trigger)
    if job == "targets":
        if extra_out:
            ingest.quarantine_messages(messages, extra_out, f"{checkpoint}-rejects", trigger)
        return targets.stream_targets(messages, out, checkpoint, k or 3, trigger)
    if job == "counts":
        return aggregates.stream_purchase_counts(messages, out, checkpoint, trigger, redelivery_window)
    if job == "popular":
        return aggregates.stream_popular_products(messages, out, checkpoint, k or 4, trigger, redelivery_window)
    if job == "persistent":
        return aggregates.stream_persistent_searchers(messages, out, checkpoint, trigger, redelivery_window)
    raise ValueError(f"unknown job {job!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["ingest", "distinct", "archive", "increment", "live", "targets",
                                        "counts", "popular", "persistent"])
    parser.add_argument("--source", choices=["kafka", "parquet", "text"], default="kafka")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="Kafka topic")
    parser.add_argument("--path", help="folder of message files, for file sources")
    parser.add_argument("--out", required=True)
    parser.add_argument("--extra-out", help="quarantine folder (ingest, targets) or pending folder (increment)")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--interval", default="1 second", help="micro-batch interval")
    parser.add_argument("--k", type=int)
    parser.add_argument("--redelivery-window")
    parser.add_argument("--state-partitions", type=int, help="shuffle and state partitions of the query")
    args = parser.parse_args(argv)
    spark = build_session(f"retarget-stream-{args.job}")
    if args.source == "kafka":
        options = {"kafka.bootstrap.servers": args.servers, "subscribe": args.topic, "startingOffsets": "earliest"}
        messages = read_activity_stream(spark, "kafka", **options)
    else:
        messages = read_activity_stream(spark, args.source, args.path)
    if args.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.state_partitions))
    start(args.job, messages, args.out, args.checkpoint, {"processingTime": args.interval},
          args.extra_out, args.k, args.redelivery_window)
    # Runs until a query of the job stops or fails (a failure raises here).
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
