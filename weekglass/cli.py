"""Command-line interface with one subcommand per job. Run with --help to list them."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekglass.jobs import assistant, briefs, dictionary, drafting, ingest, warehouse
from weekglass.jobs.chat import Model
from weekglass.jobs.failures import FailureLog
from weekglass.jobs.history import History
from weekglass.jobs.incremental import IncrementalWarehouse
from weekglass.jobs.newsletter import Newsletter
from weekglass.jobs.weekly import WeeklyAnalysis
from weekglass.plans.catalogue import QUERIES
from weekglass.session import build_session
from weekglass.sources.archive import WeekSelection, select_weeks
from weekglass.sources.inputs import read_events, read_input
from weekglass.sources.scratch import checkpoint
from weekglass.sources.shards import read_shard_files
from weekglass.streaming import events, replies, signals
from weekglass.streaming.feeds import read_feed

MAX_DISPLAY_ROWS = 50

# Maps each streaming job to its input table and the function that starts its query.
STREAMING_JOBS = {
    "warehouse": ("web_events", events.keep_warehouse),
    "sessions": ("web_events", events.keep_sessions),
    "orders": ("web_events", events.append_orders),
    "products": ("web_events", events.keep_product_days),
    "signals": ("property_weeks", signals.keep_signals),
}


def _load_shards(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load daily JSON shards into an event table."""
    loader = ingest.ShardLoader(spark, args.target)
    loader.load(read_shard_files(spark, args.inbox))
    return loader.report().orderBy("shard", "outcome")


def _publish_dictionary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the export's data dictionary."""
    return dictionary.publish_dictionary(
        spark, args.source, args.target, args.first_day, args.last_day
    )


def _build_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the seven analytics tables."""
    return warehouse.build_warehouse(
        spark, args.source, args.target, args.first_day, args.last_day
    )


def _run_weekly_analysis(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the weekly analysis: rebuild the history from all weeks, or update it with the latest or listed weeks."""
    analysis = WeeklyAnalysis(spark, args.source, args.target)
    if isinstance(args.weeks, str):
        mode = {"all": "replay", "latest": "latest"}[args.weeks]
        weeks = None
    else:
        mode, weeks = "single", args.weeks
    if args.live:
        analysis.analyse(IncrementalWarehouse(spark, args.target).tables(), mode, weeks)
    else:
        analysis.run(mode, weeks, args.refresh, args.first_day, args.last_day)
    return analysis.history.read_summary().orderBy("week_start")


def _archive_payloads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the payloads from the history in --source to the archive in the --target data directory."""
    History(spark, args.source).publish(args.site_id, args.target)


def _build_briefs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build briefs and HTML reports from the logged model replies."""
    return _store_briefs(
        spark,
        args,
        briefs.read_logged_runs(spark, args.source, args.models, args.weeks),
    )


def _draft_briefs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate briefs with a language model, with up to three attempts each."""
    archive_df = select_weeks(
        read_input(spark, args.source, "saved_payloads"), args.weeks
    )
    return _store_briefs(
        spark,
        args,
        drafting.request_briefs(
            archive_df, _create_model(args), args.target, args.run_no
        ),
    )


def _build_newsletter(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a validated brief for every week of the raw export, and write the latest to the outbox."""
    newsletter = Newsletter(spark, args.source, args.target)
    newsletter.run(_create_model(args), args.recipient, args.first_day, args.last_day)
    return (
        newsletter.overview()
        .select("week_start", "model", "status", "headline", "subject")
        .orderBy("week_start")
    )


def _list_failures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the runs that still need a rerun, with their failure reasons."""
    return (
        FailureLog(spark, args.target)
        .read()
        .filter("needs_rerun")
        .orderBy("model", "week_start")
    )


def _create_model(args: argparse.Namespace) -> Model:
    return Model(args.model, args.chat, args.parallel_calls)


def _store_briefs(
    spark: SparkSession, args: argparse.Namespace, runs_df: DataFrame
) -> DataFrame:
    runs_df = checkpoint(runs_df)
    store = briefs.BriefStore(spark, args.target)
    store.store_reports(runs_df, read_input(spark, args.source, "saved_payloads"))
    briefs.AuditTrail(spark, args.target).apply(runs_df)
    return (
        store.store(runs_df)
        .groupBy("model", "status")
        .count()
        .orderBy("model", "status")
    )


def _evaluate_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score and rank the language models, and record the primary one."""
    evaluation = briefs.ModelEvaluation(spark, args.target)
    evaluation.store_scores(
        briefs.read_logged_runs(spark, args.source, args.models, args.weeks)
    )
    evaluation.summarise()
    return evaluation.choose_primary().orderBy("model_rank")


def _audit_assistant(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate every logged assistant answer against the data retrieved for it."""
    return (
        assistant.audit_logged_turns(spark, args.source, args.target)
        .groupBy("status")
        .count()
    )


def _answer_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a table of questions with a language model, using the saved results."""
    questions_df = spark.read.parquet(args.questions)
    archive_df = read_input(spark, args.source, "saved_payloads")
    published_df = briefs.BriefStore(spark, args.target).published()
    return assistant.answer_with_model(
        questions_df, archive_df, published_df, _create_model(args), args.target
    ).drop("retrieved")


def _merge_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of events into the live tables, including arbitrarily late data."""
    weeks = IncrementalWarehouse(spark, args.target).merge(
        read_events(spark, args.source), args.delivery
    )
    print("Weeks rewritten:", *weeks)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in an inbox."""
    input_table, start_query = STREAMING_JOBS[args.job]
    start_query(
        read_feed(spark, input_table, args.inbox), args.target, args.every
    ).awaitTermination()


def _stream_replies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the model replies that arrive in an inbox against the saved payloads."""
    replies_df = read_feed(spark, "brief_replies", args.inbox)
    archive_df = read_input(spark, args.source, "saved_payloads")
    replies.validate_replies(
        replies_df, archive_df, args.target, args.every
    ).awaitTermination()
    return replies.ReplyStore(spark, args.target).tally()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query, and show its first rows or save the full result."""
    result_df = QUERIES[args.name](spark, args.source)
    return result_df.write.parquet(args.out) if args.out else result_df


def _parse_weeks(text: str) -> WeekSelection:
    return (
        text
        if text in ("all", "latest")
        else [date.fromisoformat(day.strip()) for day in text.split(",")]
    )


OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "job": {"choices": list(STREAMING_JOBS)},
    "weeks": {
        "type": _parse_weeks,
        "help": "all, latest, or Mondays such as 2020-12-07,2020-12-28",
    },
    "--source": {"required": True, "help": "the folder to read"},
    "--target": {"required": True, "help": "the folder that holds the results"},
    "--inbox": {"required": True, "help": "the folder in which files arrive"},
    "--out": {"help": "a new folder for the result as Parquet"},
    "--first-day": {"help": "yyyyMMdd, inclusive"},
    "--last-day": {"help": "yyyyMMdd, inclusive"},
    "--refresh": {"action": "store_true", "help": "rebuild the analytics tables first"},
    "--live": {
        "action": "store_true",
        "help": "read the live tables in the target instead of built ones",
    },
    "--weeks": {
        "type": _parse_weeks,
        "default": "all",
        "help": "all, latest, or comma-separated Mondays",
    },
    "--models": {"nargs": "+", "help": "by default all"},
    "--model": {
        "required": True,
        "help": "the name under which the replies are logged",
    },
    "--chat": {
        "required": True,
        "type": pkgutil.resolve_name,
        "help": "your model client, as module:function",
    },
    "--parallel-calls": {
        "type": int,
        "help": "by default 16 for each core of the cluster",
    },
    "--recipient": {"required": True, "help": "the address for the mail in the outbox"},
    "--questions": {
        "required": True,
        "help": "Parquet with turn_id, site_id, selected_week and question",
    },
    "--run-no": {
        "type": int,
        "default": 1,
        "help": "raise it to ask again instead of resuming",
    },
    "--site-id": {"required": True, "type": int},
    "--delivery": {
        "required": True,
        "type": int,
        "help": "a number that stands for exactly these events",
    },
    "--every": {
        "help": "an interval such as '5 minutes'; without one, drain the inbox and stop"
    },
}
COMMANDS = {
    "load-shards": (_load_shards, "--inbox --target"),
    "dictionary": (_publish_dictionary, "--source --target --first-day --last-day"),
    "build-models": (_build_models, "--source --target --first-day --last-day"),
    "weekly": (
        _run_weekly_analysis,
        "weeks --source --target --refresh --first-day --last-day --live",
    ),
    "archive": (_archive_payloads, "--source --target --site-id"),
    "draft": (
        _draft_briefs,
        "--source --target --chat --model --parallel-calls --run-no --weeks",
    ),
    "newsletter": (
        _build_newsletter,
        "--source --target --chat --model --parallel-calls --recipient --first-day --last-day",
    ),
    "failures": (_list_failures, "--target"),
    "briefs": (_build_briefs, "--source --target --models --weeks"),
    "evaluate": (_evaluate_models, "--source --target --models --weeks"),
    "audit-assistant": (_audit_assistant, "--source --target"),
    "ask": (
        _answer_questions,
        "--source --target --questions --chat --model --parallel-calls",
    ),
    "merge-events": (_merge_events, "--source --target --delivery"),
    "stream": (_run_stream, "job --inbox --target --every"),
    "stream-replies": (_stream_replies, "--inbox --source --target --every"),
    "query": (_run_query, "name --source --out"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments. The `run` attribute of the result is the subcommand's handler."""
    parser = argparse.ArgumentParser(
        prog="weekglass", description="Weekly web analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, reusing the active Spark session if there is one."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = parse_arguments(argv)
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=100)
