"""CLI command handlers. Each function's name and docstring become the command's name and help text."""

from __future__ import annotations

import dataclasses
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from changefeed.catalog import get_queries
from changefeed.cli import options as given
from changefeed.cli.options import AddOptions, option, path
from changefeed.cli.stopping import run_until_interrupted
from changefeed.functions.times import WINDOW
from changefeed.jobs import export as exporting
from changefeed.jobs import maintenance
from changefeed.jobs.end_to_end import run_feed_to_dashboard
from changefeed.jobs.ledger import ProgressLedger
from changefeed.jobs.recovery import DeadLetterReplay
from changefeed.jobs.report import publish_reports
from changefeed.model import ALL_SERIES, BY_FAMILY, BY_WIKI
from changefeed.plans.dashboard.lists import recent_rows
from changefeed.plans.dashboard.snapshots import get_latest_export_files
from changefeed.plans.feed.normalize import COMMENT_LIMIT, SOURCE_TAG
from changefeed.plans.history.audits import compute_table_stats
from changefeed.plans.messages.enrichment import enrich
from changefeed.plans.messages.routing import DEAD_LETTERS, read_routed, write_routed
from changefeed.plans.messages.validation import valid_events
from changefeed.sources import lookup as lookups
from changefeed.sources.batch_table import COMPACTED_FILE_BYTES
from changefeed.sources.snapshots import read_export_files, read_fallback_files
from changefeed.sources.tables import read_histories
from changefeed.sources.warehouse import Warehouse
from changefeed.streaming import archiving, counting, patterns
from changefeed.streaming.ingest import FeedIngest

Action = Callable[[SparkSession, Namespace], None]


@dataclasses.dataclass(frozen=True)
class Command:
    """A CLI subcommand with its handler and options."""

    name: str
    run: Action
    options: tuple[AddOptions, ...]


COMMANDS: list[Command] = []

_FOLDER_JOBS = {
    "archive": archiving.EventArchive,
    "daily-totals": archiving.DailyTotals,
    "closed-windows": counting.ClosedWindows,
    "distinct-changes": counting.DistinctChanges,
    "page-bursts": patterns.PageBursts,
    "new-page-followups": patterns.NewPageFollowups,
    "wiki-silences": patterns.WikiSilences,
}

_OUTPUT = path("--output", "the folder to write to")
_PROGRESS = path("--progress", "the folder for this stream's saved progress")
_SINCE = option(
    "--since",
    type=date.fromisoformat,
    help="read only what a warehouse got from this UTC day on",
)


def _register_command(*options: AddOptions) -> Callable[[Action], Action]:
    def register(handler: Action) -> Action:
        COMMANDS.append(Command(handler.__name__.replace("_", "-"), handler, options))
        return handler

    return register


@_register_command(
    given.add_feed,
    given.add_log,
    _PROGRESS,
    given.add_pace,
    option(
        "--limit", type=int, help="publish only this many events and stop, as a trial"
    ),
    option("--source", default=SOURCE_TAG, help="the source tag of the messages"),
    option(
        "--comment-limit",
        type=int,
        default=COMMENT_LIMIT,
        help="the length at which comments are cut",
    ),
)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Publish the captured feed's events to the message log."""
    job = FeedIngest(
        spark,
        given.log(options),
        given.feed(options),
        options.progress,
        settings=given.pace(options),
        source=options.source,
        comment_limit=options.comment_limit,
    )
    if options.limit is None:
        run_until_interrupted(job)
    else:
        job.publish_first(options.limit)


@_register_command(given.add_lookup, _OUTPUT)
def publish_lookup(spark: SparkSession, options: Namespace) -> None:
    """Publish the lookup table as CSV, replacing the previous version."""
    lookups.publish_lookup(given.lookup(spark, options), options.output)


@_register_command(
    given.add_warehouse,
    option(
        "--load", metavar="PATH", help="a data folder whose histories are to be loaded"
    ),
)
def setup(spark: SparkSession, options: Namespace) -> None:
    """Create the summary database and tables if they don't exist, and describe them."""
    warehouse = given.warehouse(spark, options).create()
    if options.load:
        maintenance.load_histories(warehouse, read_histories(spark, options.load))
    maintenance.describe_warehouse(warehouse).show(truncate=False)


@_register_command(
    given.add_stream,
    given.add_lookup,
    given.add_warehouse,
    option(
        "--separate-queries",
        action="store_true",
        help="let each series read the log by itself",
    ),
)
def count(spark: SparkSession, options: Namespace) -> None:
    """Stream the message log into the three summary tables."""
    warehouse = given.warehouse(spark, options).create()
    log = given.log(options)
    lookup_df = given.lookup(spark, options)
    settings = given.stream(options)
    job = counting.WarehouseCounts(
        spark, log, warehouse, lookup_df, options.separate_queries, settings=settings
    )
    run_until_interrupted(job)


@_register_command(
    given.add_warehouse,
    option("--yes", action="store_true", required=True, help="confirm the reset"),
)
def reset(spark: SparkSession, options: Namespace) -> None:
    """Reset the summary tables and checkpoints. To rebuild them, run count from the earliest offset."""
    retired_path = given.warehouse(spark, options).open().reset()
    print(
        f"The warehouse is empty. Its old files in {retired_path} are no longer used and can be removed."
    )


@_register_command(
    given.add_histories,
    _SINCE,
    option("--rows", type=int, default=10, help="how many rows to show per table"),
)
def status(spark: SparkSession, options: Namespace) -> None:
    """Show the size and the most recently written rows of each summary table."""
    compute_table_stats(given.histories(spark, options, options.since)).show(
        truncate=False
    )
    for series, history_df in given.newest_parts(
        spark, options, dict.fromkeys(ALL_SERIES, options.rows)
    ).items():
        recent_rows(history_df, series, options.rows).show(options.rows, truncate=False)


@_register_command(given.add_stream, _PROGRESS)
def preview(spark: SparkSession, options: Namespace) -> None:
    """Print each micro-batch's overall and per-wiki counts. Requires no lookup or summary tables."""
    job = counting.ConsolePreview(
        spark, given.log(options), options.progress, settings=given.stream(options)
    )
    run_until_interrupted(job)


@_register_command(
    option("job", choices=_FOLDER_JOBS),
    given.add_stream,
    _OUTPUT,
    option(
        "--salts",
        type=int,
        default=patterns.NewPageFollowups.salts,
        help="for follow-ups: the tasks per hot page",
    ),
)
def stream(spark: SparkSession, options: Namespace) -> None:
    """Run the selected streaming job, storing its checkpoint and output in one directory."""
    job = _FOLDER_JOBS[options.job](
        spark, given.log(options), options.output, settings=given.stream(options)
    )
    if isinstance(job, patterns.NewPageFollowups):
        job.salts = options.salts
    run_until_interrupted(job)


@_register_command(
    given.add_stream,
    given.add_lookup,
    _OUTPUT,
    option(
        "--span",
        type=given.duration,
        default=3 * WINDOW,
        help="the time covered; it advances by one window",
    ),
)
def sliding(spark: SparkSession, options: Namespace) -> None:
    """Stream sliding-window counts per project family."""
    job = counting.SeriesCounts(
        spark,
        given.log(options),
        options.output,
        settings=dataclasses.replace(given.stream(options), window=options.span),
        series=counting.FAMILIES_WITH_BOTS,
        lookup=given.lookup(spark, options),
        slide=options.window,
    )
    run_until_interrupted(job)


@_register_command(given.add_histories, _OUTPUT, given.add_limits)
def export(spark: SparkSession, options: Namespace) -> None:
    """Publish the latest rows of the summary tables as a new export of CSV snapshots."""
    limits = given.get_limits(options)
    export_id = exporting.export_snapshots(
        spark, given.newest_parts(spark, options, limits), options.output, limits
    )
    print(f"Published export {export_id} in {options.output}")


@_register_command(
    path("--exports", "the folder of numbered exports"),
    option(
        "--export-id",
        type=int,
        help="the one export to report on; by default the newest",
    ),
    option("--all", action="store_true", help="report on every export"),
    option(
        "--fallback",
        metavar="PATH",
        help="the folder of samples that stand in for missing snapshots",
    ),
    option(
        "--unquoted",
        action="store_true",
        help="split at every comma, for snapshots written without quoting",
    ),
    _OUTPUT,
)
def report(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dashboard's JSON document and freshness view from the latest export."""
    files_df = read_export_files(spark, options.exports, options.export_id)
    if not options.all and options.export_id is None:
        files_df = get_latest_export_files(files_df)
    fallback_df = read_fallback_files(spark, options.fallback)
    publish_reports(
        files_df,
        fallback_df,
        options.output,
        exports_folder=options.exports,
        quoted=not options.unquoted,
    )


@_register_command(given.add_feed, given.add_lookup, given.add_database, _OUTPUT)
def run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline from the captured feed to the report, and show the summary metrics."""
    warehouse = Warehouse(spark, options.database, f"{options.output}/warehouse")
    feed = given.feed(options)
    lookup_df = given.lookup(spark, options)
    report_df = run_feed_to_dashboard(
        feed, lookup_df, warehouse, options.output, given.LOGGED_BACKLOG
    )
    report_df.select("summary.*").show(vertical=True, truncate=False)


@_register_command(
    given.add_feed,
    given.add_lookup,
    given.add_warehouse,
    _OUTPUT,
    option(
        "--period",
        type=given.duration,
        default=ProgressLedger.period,
        help="the time that one delivery covers",
    ),
)
def ledger(spark: SparkSession, options: Namespace) -> None:
    """Ingest and aggregate the captured feed one delivery at a time, recording each outcome in a ledger."""
    job = ProgressLedger(
        given.warehouse(spark, options),
        options.output,
        options.period,
        given.LOGGED_BACKLOG,
    )
    job.catch_up(given.feed(options).read(spark), given.lookup(spark, options))
    job.read().orderBy("delivery_start", ascending=False).show(truncate=False)


@_register_command(given.add_log, _OUTPUT)
def validate(spark: SparkSession, options: Namespace) -> None:
    """Split the full log into an event archive and dead letters, and show counts by validation result."""
    write_routed(given.log(options).read(spark), options.output)
    read_routed(spark, options.output).groupBy("verdict").count().show()


@_register_command(
    given.add_log,
    given.add_lookup,
    given.add_warehouse,
    option(
        "--window",
        type=given.duration,
        default=WINDOW,
        help="the width of the stored windows",
    ),
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute counts from the full log, and append corrections for late events dropped by the stream."""
    warehouse = given.warehouse(spark, options).open()
    events_df = enrich(
        valid_events(given.log(options).read(spark), "bot"),
        given.lookup(spark, options),
    )
    for series, corrections_df in maintenance.backfill(
        warehouse.tables(), events_df, options.window
    ).items():
        print(f"{series.name}: {corrections_df.count()} corrections")


@_register_command(
    path(
        "--archive",
        "the output of validate, or the folder named output of the archive stream",
    ),
    option(
        "--accept",
        nargs="+",
        required=True,
        metavar="VERSION",
        help="the message versions to accept",
    ),
    given.add_lookup,
    given.add_warehouse,
    option(
        "--window",
        type=given.duration,
        default=WINDOW,
        help="the width of the stored windows",
    ),
)
def replay(spark: SparkSession, options: Namespace) -> None:
    """Revalidate dead letters against additional message versions, and add the recovered events to the tables."""
    warehouse = given.warehouse(spark, options).open()
    routed_df = read_routed(spark, options.archive)
    job = DeadLetterReplay(
        spark, warehouse.tables(), f"{warehouse.progress_folder()}/replays"
    )
    dlq_df = routed_df.filter(routed_df["route"] == DEAD_LETTERS)
    for series, updated_df in job.run(
        dlq_df, given.lookup(spark, options), options.accept, options.window
    ).items():
        print(f"{series.name}: {updated_df.count()} raised counts")
    job.remaining().groupBy("verdict").count().show()


@_register_command(
    given.add_warehouse,
    option(
        "--file-bytes",
        type=int,
        default=COMPACTED_FILE_BYTES,
        help="the size to aim at",
    ),
)
def merge_files(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the summary tables' completed daily partitions, preserving all rows."""
    warehouse = given.warehouse(spark, options).open()
    for series, days in maintenance.merge_files(warehouse, options.file_bytes).items():
        print(
            f"{series.name}: merged {len(days)} days. Nothing reads {warehouse.table(series).path}/_replaced."
        )


@_register_command(given.add_histories, _OUTPUT)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the history tables and publish the current row for each key."""
    maintenance.compact(spark, given.histories(spark, options), options.output)


@_register_command(given.add_histories, given.add_series, _OUTPUT)
def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert a history table's rows into a table of current counts."""
    series = given.series(options)
    maintenance.CurrentCounts(spark, series, options.output).merge(
        given.histories(spark, options)[series]
    )


@_register_command(given.add_histories, given.add_lookup, _OUTPUT)
def restate(spark: SparkSession, options: Namespace) -> None:
    """Recompute and publish the project family counts using a different lookup table."""
    histories = given.histories(spark, options)
    maintenance.restate(
        histories[BY_WIKI],
        histories[BY_FAMILY],
        given.lookup(spark, options),
        options.output,
    )


@_register_command(given.add_histories, given.add_series, _OUTPUT)
def dump(spark: SparkSession, options: Namespace) -> None:
    """Publish a full history table as CSV files."""
    series = given.series(options)
    exporting.dump_history(
        given.histories(spark, options)[series], series, options.output
    )


@_register_command(
    option("name", choices=get_queries(), metavar="NAME", help="one of: %(choices)s"),
    path("--data-dir", "the folder of the tables"),
    option(
        "--output",
        metavar="PATH",
        help="a new folder for the whole result as Parquet; without it, rows are shown",
    ),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query against a data directory."""
    result_df = get_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
