"""Command line: count the posts of a topic until stopped.

    python -m moodflow.streaming TARGET --lexicon FILE (--servers HOSTS --topic NAME | --folder DIR)

Counts, rejects and the checkpoint lie under TARGET. Started again with the
same TARGET, the consumer goes on where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from moodflow.functions.scoring import Lexicon
from moodflow.session import build_session
from moodflow.sources.topic import POSTS_TOPIC, message_table_stream, read_topic
from moodflow.streaming import consumer


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodflow.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("target")
    parser.add_argument("--lexicon", required=True, help="Parquet file of the scoring lexicon")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--folder", help="folder of message files, in place of Kafka")
    parser.add_argument("--topic", default="posts")
    parser.add_argument("--run-id", type=int, default=1)
    parser.add_argument("--clock", default="arrival", choices=["arrival", "event"])
    parser.add_argument("--every", default="2 seconds", help="time between batches")
    parser.add_argument("--preview", type=int, default=0, help="rows of each table to print per batch")
    parser.add_argument("--live-view", action="store_true", help="also publish the latest windows under TARGET/view")
    parser.add_argument("--stop-at-end", action="store_true", help="stop when all messages of now are read")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"moodflow-consumer-{args.run_id}")
    messages = (message_table_stream(spark, args.folder) if args.folder else
                read_topic(spark, args.servers, args.topic, starting="earliest")
                .withColumn("topic", F.lit(POSTS_TOPIC)))
    job = consumer.count_job(args.target, Lexicon.load(spark.read.parquet(args.lexicon)), args.run_id, args.clock,
                             args.preview, f"{args.target}/view" if args.live_view else None)
    trigger = {"availableNow": True} if args.stop_at_end else {"processingTime": args.every}
    query = consumer.start(messages, job, f"{args.target}/_checkpoint-{args.run_id}", trigger)
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        # A batch that this interrupts is repeated by the next start.
        query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
