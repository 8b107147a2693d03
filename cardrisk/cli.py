"""The command line: publish, score, read and maintain the stores, or run a plan."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, to_json

from cardrisk.folders import Folder
from cardrisk.functions.times import ISO_MICROS
from cardrisk.jobs import ingest, maintenance, publishing
from cardrisk.operators import reads
from cardrisk.operators.scoring import BATCH_KEYS
from cardrisk.plans.catalog import PLANS
from cardrisk.schemas import (
    DEAD_LETTER_SCHEMA,
    RAW_TRANSACTION_SCHEMA,
    SKIPPED_FILE_SCHEMA,
    SUBMISSION_SCHEMA,
)
from cardrisk.session import get_spark_session
from cardrisk.settings import RuleSettings
from cardrisk.sources.feeds import Feed, FolderFeed
from cardrisk.sources.kafka import KafkaFeed, SaslLogin
from cardrisk.sources.mongo import mongo_stores
from cardrisk.sources.stores import ParquetStore, Store, Stores, new_write_id
from cardrisk.sources.tables import read_replay_files, trigger_bytes
from cardrisk.streaming.hygiene import start_intake
from cardrisk.streaming.live import TRIGGER_SECONDS, running_live
from cardrisk.streaming.runner import Schedule
from cardrisk.streaming.scoring import start_scoring
from cardrisk.workspace import transient_tables

# Read secrets from environment variables so they don't appear in process listings.
KAFKA_PASSWORD_ENV_VAR = "CARDRISK_KAFKA_PASSWORD"
MONGO_URI_ENV_VAR = "CARDRISK_MONGO_URI"

Args = argparse.Namespace
Parser = argparse.ArgumentParser


def _get_secret(name: str) -> str:
    if name not in os.environ:
        raise ValueError(f"set the environment variable {name}")
    return os.environ[name]


def _topic_options(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--topic-folder", help="a folder that serves as the topic"
    )
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="the broker's bootstrap servers"
    )
    parser.add_argument("--kafka-topic", default="transactions")
    parser.add_argument("--kafka-protocol", default="PLAINTEXT")
    parser.add_argument(
        "--kafka-user", help=f"SASL user; the password is in ${KAFKA_PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--kafka-mechanism", default="PLAIN")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument(
        "--max-per-trigger",
        type=int,
        help="messages from a broker; 1000 unless given, 0 for all",
    )
    parser.add_argument(
        "--max-bytes-per-trigger",
        type=int,
        help="from a folder; 128 MiB per core unless given",
    )


def _build_feed(spark: SparkSession, args: Args) -> Feed:
    if args.topic_folder:
        if args.max_per_trigger is not None:
            raise ValueError(
                "a folder is read in whole files: use --max-bytes-per-trigger"
            )
        max_bytes = args.max_bytes_per_trigger or trigger_bytes(spark)
        return FolderFeed(
            Folder(spark, args.topic_folder), max_bytes_per_trigger=max_bytes
        )
    if args.max_bytes_per_trigger is not None:
        raise ValueError("a broker is read in messages: use --max-per-trigger")
    credentials = None
    if args.kafka_user:
        credentials = SaslLogin(
            args.kafka_user, _get_secret(KAFKA_PASSWORD_ENV_VAR), args.kafka_mechanism
        )
    return KafkaFeed(
        spark,
        args.kafka,
        args.kafka_topic,
        args.kafka_protocol,
        credentials,
        args.starting_offsets,
        (
            KafkaFeed.max_per_trigger
            if args.max_per_trigger is None
            else args.max_per_trigger
        ),
    )


def _store_options(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--stores", metavar="FOLDER", help="the folder of the Parquet stores"
    )
    backend_group.add_argument(
        "--mongo", metavar="DATABASE", help=f"a database at ${MONGO_URI_ENV_VAR}"
    )
    parser.add_argument("--transaction-collection", default="transactions")
    parser.add_argument("--alert-collection", default="fraud_alerts")


def _parquet_store_options(parser: Parser) -> None:
    parser.add_argument("--stores", metavar="FOLDER", required=True)


def _build_stores(spark: SparkSession, args: Args) -> Stores:
    if args.stores:
        return Stores.under(Folder(spark, args.stores))
    collections = args.transaction_collection, args.alert_collection
    return mongo_stores(spark, _get_secret(MONGO_URI_ENV_VAR), args.mongo, *collections)


def _rule_options(parser: Parser) -> None:
    parser.add_argument("--amount-threshold", type=float)
    parser.add_argument("--high-risk-countries", metavar="CODES", help="such as NG,RU")
    parser.add_argument("--rapid-count", type=int)


def _build_rule_settings(args: Args) -> RuleSettings:
    return RuleSettings.as_typed(
        args.amount_threshold, args.high_risk_countries, args.rapid_count
    )


def _trigger_options(parser: Parser) -> None:
    parser.add_argument("--checkpoint", metavar="FOLDER", required=True)
    parser.add_argument("--every", metavar="SECONDS", type=int, default=TRIGGER_SECONDS)


def _schedule_options(parser: Parser) -> None:
    _trigger_options(parser)
    parser.add_argument(
        "--once", action="store_true", help="take what is available, then stop"
    )


def _build_schedule(spark: SparkSession, args: Args) -> Schedule:
    return Schedule(Folder(spark, args.checkpoint), None if args.once else args.every)


def _submission_options(parser: Parser) -> None:
    parser.add_argument(
        "--submissions", metavar="FOLDER", required=True, help="Parquet files"
    )
    parser.add_argument("--answers", metavar="FOLDER", required=True)


def _open_submissions(
    spark: SparkSession, args: Args
) -> tuple[DataFrame, publishing.Answers]:
    feed = FolderFeed(
        Folder(spark, args.submissions), SUBMISSION_SCHEMA, trigger_bytes(spark)
    )
    return feed.subscribe(), publishing.Answers.under(Folder(spark, args.answers))


def _quarantine_options(parser: Parser) -> None:
    parser.add_argument(
        "--quarantine", metavar="FOLDER", help="keep undecodable messages here"
    )


def _build_quarantine_store(spark: SparkSession, args: Args) -> Store | None:
    return (
        ParquetStore(Folder(spark, args.quarantine), DEAD_LETTER_SCHEMA)
        if args.quarantine
        else None
    )


def _page_options(parser: Parser) -> None:
    parser.add_argument("--limit", type=int, default=reads.DEFAULT_LIMIT)
    parser.add_argument("--skip", type=int, default=0)


def _option(*names: str, **kwargs) -> Callable[[Parser], None]:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _print_page(df: DataFrame) -> None:
    """Print up to ``reads.MAX_LIMIT`` rows as JSON lines."""
    json_col = to_json(struct("*"), ISO_MICROS | {"ignoreNullFields": "false"})
    for (line,) in df.select(json_col).take(reads.MAX_LIMIT):
        print(line)


def intake(spark: SparkSession, args: Args) -> None:
    """Validate and publish incoming submissions, writing a response for each."""
    submissions, response_stores = _open_submissions(spark, args)
    query = start_intake(
        submissions,
        _build_schedule(spark, args),
        _build_feed(spark, args),
        response_stores,
    )
    query.awaitTermination()


def replay(spark: SparkSession, args: Args) -> None:
    """Publish files of JSON arrays without validating them."""
    files = read_replay_files(Folder(spark, args.files))
    skipped_store = ParquetStore(Folder(spark, args.skipped), SKIPPED_FILE_SCHEMA)
    publishing.replay_files(
        files, _build_feed(spark, args), skipped_store, new_write_id("replay")
    )


def score(spark: SparkSession, args: Args) -> None:
    """Stream the topic into the stores, scoring each micro-batch."""
    query = start_scoring(
        _build_feed(spark, args).subscribe(),
        _build_schedule(spark, args),
        _build_stores(spark, args),
        _build_rule_settings(args),
        unique_ids=not args.keep_resends,
        quarantine=_build_quarantine_store(spark, args),
    )
    query.awaitTermination()


def live(spark: SparkSession, args: Args) -> None:
    """Run intake and scoring together until one of them stops."""
    submissions, response_stores = _open_submissions(spark, args)
    with running_live(
        submissions,
        _build_feed(spark, args),
        response_stores,
        _build_stores(spark, args),
        Folder(spark, args.checkpoint),
        _build_rule_settings(args),
        every_seconds=args.every,
        quarantine=_build_quarantine_store(spark, args),
    ):
        spark.streams.awaitAnyTermination()


def backfill(spark: SparkSession, args: Args) -> None:
    """Load a Parquet table of historical transactions, scoring them per batch_id."""
    history = Folder(spark, args.input).read(RAW_TRANSACTION_SCHEMA)
    ingest.backfill(
        history, _build_stores(spark, args), args.load_id, _build_rule_settings(args)
    )


def transaction(spark: SparkSession, args: Args) -> None:
    """Show one stored transaction."""
    transaction_df = reads.get_transaction(
        _build_stores(spark, args).transactions.read(), args.id
    )
    if transaction_df.isEmpty():
        raise SystemExit(f"no transaction has the id {args.id!r}")
    _print_page(transaction_df)


def transactions(spark: SparkSession, args: Args) -> None:
    """Show a page of stored transactions, newest first."""
    store = _build_stores(spark, args).transactions
    transactions_df = store.read_newest(
        args.skip + args.limit, reads.matches_card(args.card)
    )
    _print_page(
        reads.list_transactions(transactions_df, args.limit, args.skip, args.card).sort(
            "page_row"
        )
    )


def alerts(spark: SparkSession, args: Args) -> None:
    """Show a page of stored alerts, newest first."""
    store = _build_stores(spark, args).alerts
    alerts_df = store.read_newest(
        args.skip + args.limit, reads.matches_reason(args.reason)
    )
    _print_page(
        reads.list_alerts(alerts_df, args.limit, args.skip, args.reason).sort(
            "page_row"
        )
    )


def counts(spark: SparkSession, args: Args) -> None:
    """Count the rows in both stores."""
    stores = _build_stores(spark, args)
    _print_page(reads.store_counts(stores.transactions.read(), stores.alerts.read()))


# Batch IDs restart for each checkpoint and load, so the batch key includes the ingestion time.
_STORED_BATCH_COLUMNS = (*maintenance.INGESTION_COLUMNS, *BATCH_KEYS)


def repair(spark: SparkSession, args: Args) -> None:
    """Add missing alerts for stored transactions."""
    stores = _build_stores(spark, args)
    transactions_df = stores.transactions.read()
    recovered = maintenance.repair_alerts(
        transactions_df,
        stores.alerts,
        _build_rule_settings(args),
        _STORED_BATCH_COLUMNS,
    )
    _print_page(recovered.agg(count("*").alias("recovered")))


def rescore(spark: SparkSession, args: Args) -> None:
    """Rescore stored transactions with the given rule settings and update the alert store."""
    stores = _build_stores(spark, args)
    transactions_df = stores.transactions.read()
    changes = maintenance.rescore_alerts(
        transactions_df,
        stores.alerts,
        _build_rule_settings(args),
        _STORED_BATCH_COLUMNS,
    )
    _print_page(changes.groupBy("change_kind").count())


def compact(spark: SparkSession, args: Args) -> None:
    """Keep one alert per transaction and compact small streaming files into daily partitions."""
    stores = _build_stores(spark, args)
    maintenance.compact_alerts(stores.alerts)
    maintenance.cluster_transactions(stores.transactions)


def run(spark: SparkSession, args: Args) -> None:
    """Run a plan over a data folder."""
    result = PLANS[args.plan](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


_COMMANDS = {
    intake: [_submission_options, _topic_options, _schedule_options],
    replay: [
        _option("files", help="a JSON file, or a folder of them"),
        _option(
            "--skipped",
            metavar="FOLDER",
            required=True,
            help="report skipped files here",
        ),
        _topic_options,
    ],
    score: [
        _topic_options,
        _store_options,
        _schedule_options,
        _rule_options,
        _quarantine_options,
        _option(
            "--keep-resends",
            action="store_true",
            help="store and count repeated ids too",
        ),
    ],
    live: [
        _submission_options,
        _topic_options,
        _store_options,
        _trigger_options,
        _rule_options,
        _quarantine_options,
    ],
    backfill: [
        _option("input"),
        _option(
            "--load-id", required=True, help="names the input; a repeat adds nothing"
        ),
        _store_options,
        _rule_options,
    ],
    transaction: [_option("id"), _store_options],
    transactions: [_store_options, _page_options, _option("--card")],
    alerts: [_store_options, _page_options, _option("--reason")],
    counts: [_store_options],
    repair: [_store_options, _rule_options],
    rescore: [_parquet_store_options, _rule_options],
    compact: [_parquet_store_options],
    run: [
        _option("plan", choices=PLANS, metavar="PLAN", help="see the command 'plans'"),
        _option("--data", metavar="FOLDER", required=True),
        _option(
            "--output", metavar="FOLDER", help="write Parquet here instead of printing"
        ),
    ],
}


def _parser() -> Parser:
    parser = Parser(prog="cardrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_groups in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    subparsers.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its intermediate tables on exit."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:30s}{PLANS[name].__doc__.splitlines()[0]}" for name in PLANS
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardrisk").setLevel(logging.INFO)
    try:
        with transient_tables():
            args.command(SparkSession.getActiveSession() or get_spark_session(), args)
    except ValueError as error:
        parser.error(str(error))
