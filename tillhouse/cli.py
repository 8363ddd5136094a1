"""The command line: one command per job. The exit code is 1 if a table failed or a check found faults."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.catalog import REPORTS
from tillhouse.model.silver import CLEANING_RULES
from tillhouse.operators.compaction import compact
from tillhouse.plans.backfill import load_all_layers
from tillhouse.plans.bronze import ingest
from tillhouse.plans.gold import refresh_star
from tillhouse.plans.lake import TABLES, Lake
from tillhouse.plans.maintenance import get_commit_history, find_expired_folders
from tillhouse.plans.restatement import restate, restate_period
from tillhouse.plans.star import StoredStar
from tillhouse.plans.steps import Outcome
from tillhouse.plans.sync import run_live_flow, sync
from tillhouse.quality.lineage import publish_row_counts
from tillhouse.quality.reconciliation import revenue_trail, find_unreconciled_months
from tillhouse.quality.rejects import quarantine
from tillhouse.quality.star import find_integrity_violations
from tillhouse.reports.dashboard import refresh_dashboard
from tillhouse.session import build_session
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import FEEDS, SALES_FEEDS
from tillhouse.sources.growing import GrowingFiles
from tillhouse.sources.landing import Landing
from tillhouse.sources.table import KEY_BUCKETS
from tillhouse.streaming.health import start_health_monitor
from tillhouse.streaming.marts import MARTS
from tillhouse.streaming.platform import CHUNK_SECONDS, LIVE_SECONDS, Platform


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    lake = Lake(
        build_session(options.master), options.path, key_buckets=options.key_buckets
    )
    return options.run(lake, options) or 0


def _sync(lake: Lake, options: Namespace) -> int:
    """take what has landed through to the star schema, layer by layer"""
    return _print_outcomes(
        *sync(
            lake, _create_source(lake, options), **_get_cleaning_options(options)
        ).values()
    )


def _ingest(lake: Lake, options: Namespace) -> int:
    """take what has landed to the raw tables"""
    return _print_outcomes(
        ingest(lake, _create_source(lake, options), strict=options.strict)
    )


def _clean(lake: Lake, options: Namespace) -> int:
    """take what has landed to the raw and the clean tables"""
    return _print_outcomes(
        *run_live_flow(
            lake, _create_source(lake, options), **_get_cleaning_options(options)
        ).values()
    )


def _refresh(lake: Lake, _options: Namespace) -> int:
    """bring the star schema up to date with the clean tables"""
    return _print_outcomes(refresh_star(lake))


def _stream(lake: Lake, options: Namespace) -> None:
    """keep all layers and the live marts current until stopped"""
    on_refreshed = refresh_dashboard if options.dashboard else None
    platform = Platform(
        lake,
        _landing(lake, options),
        marts=MARTS,
        strict=options.strict,
        on_refreshed=on_refreshed,
    )
    if options.once:
        platform.catch_up()
    else:
        with platform.start(options.live_seconds, options.chunk_seconds):
            platform.wait()


def _monitor(lake: Lake, options: Namespace) -> None:
    """keep hourly figures on what each feed delivers until stopped"""
    pace = None if options.once else options.live_seconds
    start_health_monitor(
        lake, _landing(lake, options), every_seconds=pace
    ).awaitTermination()


def _backfill(lake: Lake, options: Namespace) -> int:
    """merge a feed archive into the raw and the clean tables, and refresh the star schema"""
    archive = Archive(
        lake.spark, options.archive, since=options.since, until=options.until
    )
    return _print_outcomes(load_all_layers(lake, archive))


def _report(lake: Lake, options: Namespace) -> None:
    """answer a question from a lake or a feed archive"""
    _write_or_show(REPORTS[options.name](lake.spark, options.path), options)


def _sql(lake: Lake, options: Namespace) -> None:
    """run a query over the lake's tables"""
    lake.register_views()
    _write_or_show(lake.spark.sql(options.query), options)


def _dashboard(lake: Lake, options: Namespace) -> None:
    """bring the stored dashboard panels up to date"""
    _write_or_show(refresh_dashboard(lake).read(), options)


def _lineage(lake: Lake, options: Namespace) -> None:
    """count the rows of every layer, and keep the counts as a JSON report"""
    landing = _landing(lake, options)
    _write_or_show(
        publish_row_counts(
            lake,
            {feed: landing.read(feed) for feed in FEEDS if landing.count_files(feed)},
        ),
        options,
    )


def _quarantine(lake: Lake, options: Namespace) -> None:
    """store the rows of a feed archive that reach no clean table, and count them by reason"""
    archive = Archive(lake.spark, options.archive)
    stored = quarantine(lake, {feed: archive.feed(feed) for feed in FEEDS})
    _write_or_show(
        stored.read().groupBy("feed", "reason").count().orderBy("feed", "reason"),
        options,
    )


def _check(lake: Lake, _options: Namespace) -> int:
    """look for orphaned or repeated keys and broken customer history"""
    faults = find_integrity_violations(StoredStar(lake)).collect()
    print(
        "\n".join(f"{fault}: {rows} rows" for fault, rows in faults)
        or "the star schema is sound"
    )
    return int(bool(faults))


def _history(lake: Lake, options: Namespace) -> None:
    """show a table's last commits"""
    _write_or_show(
        get_commit_history(lake.table(options.table).latest(), options.commits), options
    )


def _compact(lake: Lake, options: Namespace) -> None:
    """merge a table's small files"""
    _write_or_show(
        get_commit_history(compact(lake.table(options.table).latest()), commits=1),
        options,
    )


def _replay(lake: Lake, options: Namespace) -> None:
    """clean a period of a raw table again under the present rules, and keep its quarantine right"""
    replayed = restate_period(
        lake, CLEANING_RULES[options.feed], options.first, options.last
    )
    _write_or_show(get_commit_history(replayed, commits=1), options)


def _restate(lake: Lake, options: Namespace) -> int:
    """clean whole raw tables again under the present rules, and rebuild the star schema"""
    return _print_outcomes(
        restate(lake, [CLEANING_RULES[feed] for feed in options.feeds])
    )


def _reconcile(lake: Lake, options: Namespace) -> int:
    """follow each month's revenue through the layers, and fail if one does not balance"""
    trail = revenue_trail(lake)
    _write_or_show(trail.orderBy("year", "month", "source_channel"), options)
    return int(not find_unreconciled_months(trail).isEmpty())


def _expired(lake: Lake, options: Namespace) -> None:
    """list the folders of a table that may be deleted"""
    for path in find_expired_folders(lake, options.table, options.keep):
        print(path)


def _landing(lake: Lake, options: Namespace) -> Landing:
    return Landing(
        lake.spark,
        options.landing,
        stamped=not options.unstamped,
        multi_line=not options.single_line,
    )


def _create_source(lake: Lake, options: Namespace) -> Landing | GrowingFiles:
    return (
        GrowingFiles(lake.spark, options.landing)
        if options.growing
        else _landing(lake, options)
    )


def _get_cleaning_options(options: Namespace) -> dict[str, bool]:
    return {
        "strict": options.strict,
        "pass_through": options.pass_through,
        "quarantine": options.quarantine,
    }


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.format(options.format).save(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _print_outcomes(*layers: Sequence[Outcome]) -> int:
    outcomes = [outcome for layer in layers for outcome in layer]
    for outcome in outcomes:
        counts = ", ".join(f"{name} {count}" for name, count in outcome.counts.items())
        print(
            f"{outcome.table:<22}{outcome.status:<9}{outcome.error or counts}".rstrip()
        )
    return int(any(outcome.error for outcome in outcomes))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail lakehouse on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument(
        "--key-buckets",
        type=int,
        default=KEY_BUCKETS,
        help="buckets of new dimensions and indexes",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        added.add_argument("path", help="the lake's folder")
        added.set_defaults(run=run)
        return added

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing",
        required=True,
        help="the landing zone, with one folder of CSV files per feed",
    )
    landing.add_argument(
        "--unstamped",
        action="store_true",
        help="files have no row_no and landed_at columns",
    )
    landing.add_argument(
        "--single-line",
        action="store_true",
        help="no field spans lines, so large files can be split",
    )
    loading = argparse.ArgumentParser(add_help=False, parents=[landing])
    loading.add_argument(
        "--strict",
        action="store_true",
        help="refuse a batch with junk in a number column",
    )
    archive = argparse.ArgumentParser(add_help=False)
    archive.add_argument(
        "--archive", required=True, help="the folder with one Parquet table per feed"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--rows", type=int, default=100, help="rows to print")
    output.add_argument(
        "--output", help="write all rows to this new folder instead of printing"
    )
    output.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="format of --output",
    )

    on_demand = argparse.ArgumentParser(add_help=False, parents=[loading])
    on_demand.add_argument(
        "--growing",
        action="store_true",
        help="each feed is one file, <feed>.csv, that grows",
    )
    cleaning = argparse.ArgumentParser(add_help=False, parents=[on_demand])
    cleaning.add_argument(
        "--pass-through",
        action="store_true",
        help="also store the columns that no rule reads",
    )
    cleaning.add_argument(
        "--quarantine",
        action="store_true",
        help="keep rejected rows and count each feed's faults",
    )

    command(_sync, cleaning)
    command(_ingest, on_demand)
    command(_clean, cleaning)
    command(_refresh)
    stream = command(_stream, loading)
    monitor = command(_monitor, landing)
    for running in (stream, monitor):
        running.add_argument(
            "--once", action="store_true", help="consume what has landed and end"
        )
        running.add_argument(
            "--live-seconds",
            type=float,
            default=LIVE_SECONDS,
            help="how often to look for files",
        )
    stream.add_argument(
        "--chunk-seconds",
        type=float,
        default=CHUNK_SECONDS,
        help="pace of the star schema",
    )
    stream.add_argument(
        "--dashboard",
        action="store_true",
        help="also refresh the dashboard with the star schema",
    )
    backfill = command(_backfill, archive)
    backfill.add_argument(
        "--since",
        type=date.fromisoformat,
        help="only rows that landed from this day on",
    )
    backfill.add_argument(
        "--until", type=date.fromisoformat, help="only rows that landed before this day"
    )

    command(_report, output).add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    command(_sql, output).add_argument("query")
    command(_dashboard, output)
    command(_lineage, landing, output)
    command(_quarantine, archive, output)
    command(_check)
    command(_reconcile, output)

    history = command(_history, output)
    compaction = command(_compact, output)
    expiry = command(_expired)
    for about_a_table in (history, compaction, expiry):
        about_a_table.add_argument(
            "table", choices=TABLES, metavar="table", help="one of %(choices)s"
        )
    history.add_argument("--commits", type=int, default=5)
    expiry.add_argument(
        "--keep",
        type=int,
        required=True,
        help="how many of the latest versions must stay readable",
    )
    replay = command(_replay, output)
    replay.add_argument("feed", choices=[feed.name for feed in SALES_FEEDS])
    replay.add_argument("first", type=date.fromisoformat)
    replay.add_argument("last", type=date.fromisoformat)
    command(_restate).add_argument("feeds", nargs="+", choices=CLEANING_RULES)
    return parser
