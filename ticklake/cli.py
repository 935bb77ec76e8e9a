"""Command line for the long-running and batch jobs, for `spark-submit`.

    spark-submit --py-files ticklake.zip ticklake/cli.py storage --kafka host:9092 --topic quote_ticks \\
        --table lake.market.ticks --checkpoint s3a://bucket/checkpoints/ticks

Topic options: `--kafka SERVERS --topic NAME` reads or writes Kafka; `--capture PATH`
uses a folder of captured records instead. Streaming commands run until stopped, or
until caught up with `--available-now`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ticklake.operators.analyst import OpenAIChatFactory, answer_once
from ticklake.operators.cleaning import clean_ticks, unusable_ticks
from ticklake.plans import dashboard as dash
from ticklake.session import build_session
from ticklake.sources.compaction import compact_table
from ticklake.sources.tables import read_ticks
from ticklake.sources.topic import KafkaTopic, read_capture_stream, read_topic
from ticklake.streaming import ingest, inspect, latest, storage, windowed


def _records(spark: SparkSession, args) -> object:
    if args.capture:
        return read_capture_stream(spark, args.capture, max_files=args.max_files)
    return read_topic(spark, KafkaTopic(args.kafka, args.topic), args.starting, args.max_offsets)


def _sink(args):
    return args.capture_out or KafkaTopic(args.kafka, args.topic)


def _topic_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--kafka", help="bootstrap servers")
    p.add_argument("--topic", default="quote_ticks")
    p.add_argument("--capture", help="folder of captured topic records to read instead of Kafka")
    p.add_argument("--starting", default="latest", help="Kafka starting offsets for a new checkpoint")
    p.add_argument("--max-offsets", type=int, default=None)
    p.add_argument("--max-files", type=int, default=None)
    p.add_argument("--available-now", action="store_true", help="stop once caught up")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticklake")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("storage", help="append the topic to the tick table (checkpointed)")
    _topic_args(p)
    p.add_argument("--table", required=True)
    p.add_argument("--path", default=None)
    p.add_argument("--format", default="parquet")
    p.add_argument("--partitioned-by", default=None, help="partition spec for a new table, e.g. days(timestamp)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="1 minute")

    p = sub.add_parser("windowed", help="30-second windowed averages to the console")
    _topic_args(p)
    p.add_argument("--checkpoint", default=None)
    p.add_argument("--log", default=None, help="also append each batch's updates here")
    p.add_argument("--window", default="30 seconds")
    p.add_argument("--watermark", default="1 minute")

    p = sub.add_parser("latest", help="keep a table of latest prices per symbol")
    _topic_args(p)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("inspect", help="print every topic message, schemaless")
    _topic_args(p)
    p.add_argument("--checkpoint", default=None)

    p = sub.add_parser("ingest", help="publish ticks for stored or landing quote responses")
    p.add_argument("--responses", required=True, help="Parquet folder of responses")
    p.add_argument("--kafka")
    p.add_argument("--topic", default="quote_ticks")
    p.add_argument("--capture-out", help="append records to this folder instead of Kafka")
    p.add_argument("--source", default="quote_api")
    p.add_argument("--on-error", default="skip", choices=["skip", "truncate"])
    p.add_argument("--quarantine", default=None, help="append dropped responses and quotes here")
    p.add_argument("--stream", action="store_true", help="keep publishing as responses land")
    p.add_argument("--checkpoint", default=None)
    p.add_argument("--available-now", action="store_true")

    p = sub.add_parser("dashboard", help="write the dashboard's rows, tiles and chart series")
    p.add_argument("--ticks", required=True, help="tick table name or location")
    p.add_argument("--coins", required=True, help="Parquet location of the coin table")
    p.add_argument("--out", required=True, help="folder for rows/, tiles/ and the series")
    p.add_argument("--rows", type=int, default=200)

    p = sub.add_parser("republish", help="replay the tick table onto a topic")
    p.add_argument("--ticks", required=True, help="tick table name or location")
    p.add_argument("--kafka")
    p.add_argument("--topic", default="quote_ticks")
    p.add_argument("--capture-out", help="append records to this folder instead of Kafka")

    p = sub.add_parser("clean", help="write the cleaned ticks and the rows they leave out")
    p.add_argument("--ticks", required=True, help="tick table name or location")
    p.add_argument("--out", required=True, help="folder for ticks/ and quarantine/")

    p = sub.add_parser("compact", help="rewrite a tick table as few large files in time order")
    p.add_argument("--table", required=True, help="catalog table; no job may write to it meanwhile")
    p.add_argument("--path", required=True, help="new folder for its files; the old ones are kept")

    p = sub.add_parser("analyst", help="answer stored questions with a model, once")
    p.add_argument("--ticks", required=True, help="tick table name or location")
    p.add_argument("--questions", required=True, help="Parquet location of questions")
    p.add_argument("--out", required=True)
    p.add_argument("--model", default="gpt-3.5-turbo")
    p.add_argument("--concurrency", type=int, default=8)

    args = parser.parse_args(argv)
    spark = build_session(f"ticklake-{args.command}")

    if args.command == "storage":
        query = storage.start_tick_storage(
            spark,
            _records(spark, args),
            args.checkpoint,
            args.table,
            args.path,
            args.format,
            args.trigger,
            args.available_now,
            partitioned_by=args.partitioned_by,
        )
    elif args.command == "windowed":
        ticks = storage.stored_ticks(_records(spark, args))
        query = windowed.start_windowed_stream(
            windowed.windowed_price_stream(ticks, args.window, args.watermark),
            checkpoint=args.checkpoint,
            log_path=args.log,
            available_now=args.available_now,
        )
    elif args.command == "latest":
        ticks = storage.stored_ticks(_records(spark, args))
        query = latest.start_latest_prices(latest.latest_prices_stream(ticks), args.checkpoint, args.out, available_now=args.available_now)
    elif args.command == "inspect":
        query = inspect.start_console(inspect.inspect_messages(_records(spark, args)), checkpoint=args.checkpoint)
    elif args.command == "ingest":
        if not args.stream:
            ingest.publish_quotes(
                spark.read.parquet(args.responses), _sink(args), args.topic, args.source, args.on_error, args.quarantine
            )
            return
        responses = ingest.read_responses_stream(spark, args.responses)
        query = ingest.start_quote_ingest(
            responses,
            _sink(args),
            args.topic,
            args.source,
            args.checkpoint,
            args.on_error,
            available_now=args.available_now,
            quarantine=args.quarantine,
        )
    elif args.command == "dashboard":
        board = dash.dashboard(read_ticks(spark, args.ticks), spark.read.parquet(args.coins), args.rows)
        for name in ("rows", "tiles", "price_series", "volume_series", "volatility_series"):
            getattr(board, name).write.mode("errorifexists").parquet(f"{args.out}/{name}")
        return
    elif args.command == "republish":
        ingest.republish(read_ticks(spark, args.ticks), _sink(args), args.topic)
        return
    elif args.command == "clean":
        ticks = read_ticks(spark, args.ticks)
        unusable_ticks(ticks).write.parquet(f"{args.out}/quarantine")
        clean_ticks(ticks).write.parquet(f"{args.out}/ticks")
        return
    elif args.command == "compact":
        compact_table(spark, args.table, args.path)
        return
    else:
        factory = OpenAIChatFactory(model=args.model)
        prompts = dash.analyst_prompts(read_ticks(spark, args.ticks), spark.read.parquet(args.questions))
        answer_once(spark, prompts, factory, args.out, args.concurrency)
        return
    query.awaitTermination()


if __name__ == "__main__":
    main()
