"""Load help-centre events, judge the reads among them, and report on the verdicts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from helpgauge.jobs.archive import EventArchive
from helpgauge.jobs.erasure import UserErasureJob
from helpgauge.jobs.history import rebuild_outcomes
from helpgauge.jobs.restatement import RestatementJob
from helpgauge.operators.verdicts import Reread
from helpgauge.plans.catalog import QUERIES
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.session import start_session
from helpgauge.sources.event_files import event_table, load_event_files
from helpgauge.sources.folders import Folder
from helpgauge.sources.landing import LandingLoader
from helpgauge.streaming.classifiers import DeadlineClassifier, TimerClassifier
from helpgauge.streaming.feeds import TotalsFeed, TotalsTable
from helpgauge.streaming.job import DeflectionJob
from helpgauge.streaming.live import LiveRun

_CLASSIFIERS = {"deadline": DeadlineClassifier, "timer": TimerClassifier}
_TOTALS = {"table": TotalsTable, "feed": TotalsFeed}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("helpgauge").setLevel(logging.INFO)
    options.command(start_session(), options)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a CSV file, or a folder of them, to the event table as one load."""
    files = Folder(spark, options.files)
    table = Folder(spark, options.events)
    quarantine = Folder(spark, options.quarantine) if options.quarantine else None
    print("load", load_event_files(files, table, options.load_no, quarantine))


def load_new(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the files with new names from the load_no=N subfolders of a landing folder."""
    loader = LandingLoader(Folder(spark, options.events), Folder(spark, options.ledger))
    loader.run_once(Folder(spark, options.landing))


def process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Judge the new events, deliver the new verdicts, update the totals, and stop."""
    job = _build_job(spark, options)
    delivered_before = set(job.feed.table.parts())
    job.run_once(event_table(Folder(spark, options.events)))
    if options.finish:
        job.finish()
    if options.show:
        runs = sorted(set(job.feed.table.parts()) - delivered_before)
        for news in job.news(runs):
            news.show(options.show, truncate=False)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep processing until interrupted, and settle open reads when no events arrive."""
    job = _build_job(spark, options)
    events = event_table(Folder(spark, options.events))
    reported = None
    with LiveRun(job.classifier, events, options.patience_minutes) as live:
        while True:
            live.tick()
            if (run := job.classifier.last_run()) != reported:
                job.report()
                reported = run


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Judge the whole event table in batch, and replace the outcome table."""
    events = event_table(Folder(spark, options.events)).read()
    rules = Rules(options.threshold_minutes)
    rebuild_outcomes(events, Folder(spark, options.outcomes), rules, options.reread)


def restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the new loads into batch verdicts, revising those that late events change."""
    restatement = RestatementJob(
        Folder(spark, options.home), Rules(options.threshold_minutes)
    )
    restatement.catch_up(event_table(Folder(spark, options.events)).read())


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the users not seen since a cut-off, and list the old versions that still hold them."""
    tables = options.events, options.outcomes, options.user_state
    erasure = UserErasureJob(*(Folder(spark, path) for path in tables))
    erasure.run(options.cutoff).write.parquet(options.report)
    print(*erasure.superseded(), sep="\n")


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive the delivered loads of past days by their received_at, and list their old folders."""
    tables = options.events, options.archive, options.delivered
    job = EventArchive(*(Folder(spark, path) for path in tables))
    job.run_once()
    print(*job.live.superseded(), sep="\n")


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_job(spark: SparkSession, options: argparse.Namespace) -> DeflectionJob:
    rules = Rules(
        threshold_minutes=options.threshold_minutes,
        watermark_delay=options.delay_minutes,
        window=options.window_minutes,
        max_clock_lead=options.max_clock_lead_minutes,
    )
    home = Folder(spark, options.home)
    return DeflectionJob(
        home, rules, _CLASSIFIERS[options.classifier], _TOTALS[options.totals]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="helpgauge", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *locations: str, **settings: object
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(name, help=summary, description=summary, **settings)
        added.set_defaults(command=command)
        for location in locations:
            added.add_argument(location)
        return added

    loading = add(load, "files", "events")
    loading.add_argument(
        "--load-no", type=int, help="a number that is loaded adds nothing"
    )
    loading.add_argument("--quarantine", help="set unsound lines aside in a table here")

    add(load_new, "landing", "events", "ledger")

    processing = add(process, "events", "home", parents=[_build_job_options_parser()])
    processing.add_argument(
        "--finish", action="store_true", help="also decide all open reads"
    )
    processing.add_argument(
        "--show", type=int, metavar="ROWS", help="print the news of the run"
    )

    watching = add(watch, "events", "home", parents=[_build_job_options_parser()])
    watching.add_argument(
        "--patience-minutes", type=_minutes, help="the silence that settles"
    )

    rebuilding = add(rebuild, "events", "outcomes", parents=[_build_threshold_parser()])
    rebuilding.add_argument(
        "--reread", type=Reread, choices=list(Reread), default=Reread.SUPERSEDE
    )

    add(restate, "events", "home", parents=[_build_threshold_parser()])

    erasing = add(erase, "events", "outcomes", "user_state", "report")
    erasing.add_argument(
        "--cutoff", type=_moment, required=True, help="ISO time, by default UTC"
    )

    add(archive, "events", "archive", "delivered")

    summaries = {
        name: inspect.getdoc(run).splitlines()[0] for name, run in QUERIES.items()
    }
    listing = (f"{name}\n    {summary}" for name, summary in summaries.items())
    querying = add(
        query, epilog="\n".join(listing), formatter_class=argparse.RawTextHelpFormatter
    )
    querying.add_argument("name", choices=QUERIES, metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    return parser


def _build_threshold_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--threshold-minutes", type=int, default=DEFAULT_RULES.threshold_minutes
    )
    return options


def _build_job_options_parser() -> argparse.ArgumentParser:
    options = _build_threshold_parser()
    options.add_argument(
        "--delay-minutes", type=_minutes, default=DEFAULT_RULES.watermark_delay
    )
    options.add_argument(
        "--window-minutes", type=_minutes, default=DEFAULT_RULES.window
    )
    options.add_argument("--max-clock-lead-minutes", type=_minutes)
    options.add_argument("--classifier", choices=_CLASSIFIERS, default="deadline")
    options.add_argument("--totals", choices=_TOTALS, default="table")
    return options


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
