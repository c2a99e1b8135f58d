"""The command line. Each job prints its row counts as one line of JSON and exits with 1 if it had to stop."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chargelake.errors import ChargelakeError, DataQualityError
from chargelake.operators.back_office import LOOKBACK
from chargelake.plans import (
    bronze,
    compaction,
    delivery,
    gold,
    incremental,
    pages,
    publishing,
    silver,
    snapshots,
    star,
)
from chargelake.plans.rebuild import STAGES, Lake, rebuild, count_table_rows
from chargelake.queries.quality import data_test_summary
from chargelake.queries.registry import discover_queries
from chargelake.schemas import FEEDS
from chargelake.session import get_spark
from chargelake.sources import feeds, parquet
from chargelake.streaming.messages import (
    MessageLanding,
    StationBoard,
    TransactionPairing,
)
from chargelake.streaming.power import PowerWindows
from chargelake.streaming.sessions import LiveDailyMart, LogIngest
from chargelake.streaming.solar_lake import SolarLakeIngest
from chargelake.streaming.updates import CurrentSessions

# Streaming job: (its class, the feed whose schema its source has, or None for a tree of meter logs).
STREAMS = {
    "logs": (LogIngest, None),
    "daily-mart": (LiveDailyMart, "meter_readings"),
    "power-windows": (PowerWindows, "meter_readings"),
    "session-updates": (CurrentSessions, "session_updates"),
    "messages": (MessageLanding, "charger_messages"),
    "transactions": (TransactionPairing, "charger_messages"),
    "station-board": (StationBoard, "charger_messages"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        counts = args.run(args)
    except ChargelakeError as error:
        print(f"chargelake: {error}", file=sys.stderr)
        return 1
    if counts is not None:
        print(json.dumps(counts))
    return 0


def _land(args: Namespace) -> dict:
    """Land meter logs as bronze."""
    lake = _create_lake(args)
    options = {
        "strict": args.strict,
        "allow_drift": args.allow_drift,
        "max_rows": args.sample,
    }
    landed = bronze.ingest_logs(
        lake.spark, args.source, lake.bronze_dir, args.site, **options
    )
    refused = dict(landed.refused.groupBy("file_status").count().collect())
    return {
        "path": landed.path,
        "stored_rows": landed.stored_rows,
        "refused_files": refused,
    }


def _recover(args: Namespace) -> dict:
    """Read the logs that were refused for a changed header, matching their columns by name."""
    return count_table_rows(
        {
            "recovered_rows": bronze.recover_drifted_logs(
                _spark(args), args.source, args.output
            )
        }
    )


def _metadata(args: Namespace) -> dict:
    """Land the session metadata documents and build their typed table."""
    lake = _create_lake(args)
    payloads = feeds.read_feed(lake.spark, args.feeds, "session_metadata")
    typed = snapshots.ingest_session_metadata(
        payloads, lake.documents_dir, f"{lake.silver_dir}/session_metadata"
    )
    return count_table_rows(
        {"valid": typed.filter("is_valid"), "broken": typed.filter("NOT is_valid")}
    )


def _silver(args: Namespace) -> dict:
    """Rebuild typed readings and sessions from bronze."""
    lake = _create_lake(args)
    return silver.build_silver(
        lake.spark, lake.bronze_dir, lake.silver_dir, strict=args.strict
    )


def _backfill(args: Namespace) -> dict:
    """Rebuild a range of silver dates, a month at a time."""
    lake = _create_lake(args)
    months = silver.backfill_silver(
        lake.spark,
        lake.bronze_dir,
        lake.silver_dir,
        args.first,
        args.last,
        run_id=args.run_id,
    )
    return {f"{first} to {last}": counts for (first, last), counts in months.items()}


def _refresh(args: Namespace) -> dict:
    """Merge new, late and re-sent meter logs into bronze and silver."""
    return delivery.ingest_delivery(
        _create_lake(args), args.source, allow_drift=args.allow_drift
    )


def _deliver(args: Namespace) -> dict:
    """Take new, late and re-sent meter logs through every layer to the published reports."""
    return delivery.publish_delivery(
        _create_lake(args), args.source, allow_drift=args.allow_drift
    )


def _compact(args: Namespace) -> dict:
    """Rewrite the small files of bronze as few large ones."""
    lake = _create_lake(args)
    partitions = compaction.compact_bronze(
        lake.spark, lake.bronze_dir, args.target_mb << 20
    )
    return (
        partitions.selectExpr(
            "sum(files_before) files_before", "sum(files_after) files_after"
        )
        .first()
        .asDict()
    )


def _solar(args: Namespace) -> dict:
    """Land the new files of the solar lake, and update its readings and hourly production."""
    job = SolarLakeIngest(_spark(args), args.output)
    job.ingest(args.source)
    return count_table_rows(
        {"readings": job.readings.read(), "hourly_production": job.hours.read()}
    )


def _load(args: Namespace) -> dict:
    """Load silver into the warehouse's raw namespace."""
    lake = _create_lake(args)
    return count_table_rows(
        gold.load_silver(lake.warehouse, lake.silver_dir, args.table or gold.RAW_TABLES)
    )


def _gold(args: Namespace) -> dict:
    """Test the session key and rebuild both marts."""
    return count_table_rows(gold.build_marts(_create_lake(args).warehouse, args.target))


def _compare(args: Namespace) -> dict:
    """Count the site-days on which the last trial build differs from the published marts."""
    return dict(
        gold.compare_trial_build(_create_lake(args).warehouse)
        .groupBy("outcome")
        .count()
        .collect()
    )


def _publish(args: Namespace) -> dict:
    """Publish the dashboard's extracts and reports."""
    lake = _create_lake(args)
    return count_table_rows(
        publishing.publish_reports(lake.warehouse, lake.reports_dir)
    )


def _rebuild(args: Namespace) -> dict:
    """Run the chain from meter logs to published reports."""
    options = {
        name: getattr(args, name)
        for name in ("first", "last", "strict", "allow_drift", "run_id")
    }
    return rebuild(_create_lake(args), args.source, **options)


def _star(args: Namespace) -> dict:
    """Update the dimensions, the facts and the prosumer mart."""
    return count_table_rows(star.refresh_star(_create_lake(args), args.feeds))


def _merge(args: Namespace) -> dict:
    """Merge exports of session updates into the session facts, passing over those that are too late."""
    lake = _create_lake(args)
    updates = parquet.read_table(lake.spark, args.updates, FEEDS["session_updates"])
    facts = incremental.merge_session_loads(
        updates, star.table_path(lake, star.SESSION_FACT), args.lookback
    )
    return count_table_rows({star.SESSION_FACT: facts})


def _pages(args: Namespace) -> dict:
    """Publish the data of the home, fleet, solar and prosumer pages."""
    return count_table_rows(pages.publish_pages(_create_lake(args)))


def _check(args: Namespace) -> dict:
    """Run the data tests on a folder of feeds."""
    violations = dict(
        data_test_summary(_spark(args), args.feeds)
        .select("test_name", "n_violations")
        .collect()
    )
    failed = [
        f"{name} ({count:,})"
        for name, count in violations.items()
        if count and name not in args.allow
    ]
    if failed:
        raise DataQualityError(f"violations in {', '.join(failed)}")
    return violations


def _stream(args: Namespace) -> None:
    """Keep a table current from a watched folder."""
    spark = _spark(args)
    job_type, feed = STREAMS[args.job]
    job = job_type(spark, args.output)
    if feed is None:
        job.watch(args.source, args.interval, args.max_files)
    else:
        job.start(
            feeds.stream_table(spark, args.source, FEEDS[feed], args.max_files),
            args.interval,
        ).awaitTermination()
    _show(job.read())


def _query(args: Namespace) -> None:
    """Run a ready-made query on a folder of feeds."""
    rows = discover_queries()[args.name](_spark(args), args.feeds)
    _show(parquet.replace_table(rows, args.output) if args.output else rows)


def _queries(_: Namespace) -> None:
    """List the ready-made queries."""
    print(
        "\n".join(
            f"{name:32}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in discover_queries().items()
        )
    )


def _spark(args: Namespace) -> SparkSession:
    return get_spark(
        settings=dict(setting.partition("=")[::2] for setting in args.conf)
    )


def _create_lake(args: Namespace) -> Lake:
    return Lake(_spark(args), args.lake.rstrip("/"), args.prefix)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _show(rows: DataFrame) -> None:
    rows.show(25, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="chargelake", description="Charging, solar and price data on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log each stage and each merged batch"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Namespace], dict | None], *, on_lake: bool = True
    ) -> Callable[..., object]:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if on_lake:
            subparser.add_argument(
                "--lake", required=True, help="the folder that holds all layers"
            )
            subparser.add_argument(
                "--prefix",
                default="chargelake",
                help="prefix of the catalog namespaces",
            )
        return subparser.add_argument

    logs_help = "the folder with one subfolder of meter logs per site"
    feeds_help = (
        "the folder with each feed as <name>.parquet; it may be the folder of a lake"
    )
    drift_help = "also land logs with added, reordered or missing columns"
    resume_help = "starting again under the same id skips what had finished"

    option = command(_land)
    option("source", help=logs_help)
    option("--site", action="append", help="land only this site; may be repeated")
    option(
        "--sample",
        type=int,
        metavar="ROWS",
        help="land at most this many rows per site, apart from the store",
    )
    option("--strict", action="store_true", help="fail if any file is refused")
    option("--allow-drift", action="store_true", help=drift_help)

    option = command(_recover, on_lake=False)
    option("source", help=logs_help)
    option("output", help="where to store the recovered rows")

    command(_metadata)("feeds", help=feeds_help)
    command(_silver)(
        "--strict", action="store_true", help="fail if any row has an invalid time"
    )

    option = command(_backfill)
    option("first", type=date.fromisoformat)
    option("last", type=date.fromisoformat)
    option("--run-id", help=resume_help)

    for option in (command(_refresh), command(_deliver)):
        option("source", help=logs_help)
        option("--allow-drift", action="store_true", help=drift_help)

    command(_compact)(
        "--target-mb",
        type=int,
        default=compaction.TARGET_BYTES >> 20,
        help="the size to aim a file at",
    )

    option = command(_solar, on_lake=False)
    option("source", help="the solar lake, in folders system_id=/year=/month=/day=")
    option("output", help="the folder for the job's tables and checkpoint")

    command(_load)(
        "--table",
        action="append",
        choices=gold.RAW_TABLES,
        help="load only this table; may be repeated",
    )
    command(_gold)(
        "--target",
        choices=gold.TARGETS,
        default="dev",
        help="ci builds in a namespace of its own",
    )
    command(_compare)
    command(_publish)

    option = command(_rebuild)
    option("source", help=logs_help)
    option("--first", choices=STAGES, default=STAGES[0])
    option("--last", choices=STAGES, default=STAGES[-1])
    option(
        "--strict",
        action="store_true",
        help="fail on a refused file or an invalid time",
    )
    option("--allow-drift", action="store_true", help=drift_help)
    option("--run-id", help=resume_help)

    command(_star)("feeds", help=feeds_help)

    option = command(_merge)
    option("updates", help="a Parquet file or folder with one or more exports")
    option(
        "--lookback",
        type=_hours,
        default=LOOKBACK,
        metavar="HOURS",
        help="how late an update may be",
    )

    command(_pages)

    option = command(_check, on_lake=False)
    option("feeds", help=feeds_help)
    option(
        "--allow",
        action="append",
        default=[],
        metavar="TEST",
        help="report this test without failing on it",
    )

    option = command(_stream, on_lake=False)
    option("job", choices=STREAMS)
    option("source", help="the folder to watch")
    option("output", help="the folder for the job's tables and checkpoint")
    option(
        "--interval",
        help="for instance '1 minute'; without it the job stops once it has caught up",
    )
    option(
        "--max-files",
        type=int,
        default=feeds.FILES_PER_BATCH,
        help="the most files in one batch",
    )

    option = command(_query, on_lake=False)
    option("name", choices=discover_queries(), metavar="NAME")
    option("feeds", help=feeds_help)
    option("--output", help="store the result here as Parquet")

    command(_queries, on_lake=False)
    return parser
