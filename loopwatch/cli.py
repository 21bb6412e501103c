"""Command-line interface: ``python -m loopwatch JOB --data FOLDER --store FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loopwatch.config import Settings
from loopwatch.plans import (
    backfill,
    catalog,
    database,
    exports,
    features,
    model_reports,
    readings,
    score_reports,
    score_table,
    scoring,
    service,
    signal_reports,
    training,
)
from loopwatch.sources.database import Database, DatabasePlant
from loopwatch.sources.plant import Plant, Store
from loopwatch.streaming.readings import (
    AverageReadings,
    CsvIngest,
    CurrentFeatures,
    LateReadings,
    SignalFreshness,
)
from loopwatch.streaming.scoring import (
    AnomalyAlerts,
    ContinuousScoring,
    ScheduledScoring,
    TracedScoring,
)

_JOB_MODULES = (
    service,
    training,
    scoring,
    backfill,
    score_table,
    exports,
    database,
    catalog,
    readings,
    features,
    model_reports,
    score_reports,
    signal_reports,
)

# A batch job is any public function defined in these modules whose first parameter is `spark`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}

STREAMS = {
    "stream_scheduled_scoring": ScheduledScoring,
    "stream_scores": ContinuousScoring,
    "stream_scores_with_model_updates": TracedScoring,
    "stream_anomaly_alerts": AnomalyAlerts,
    "stream_csv_ingest": CsvIngest,
    "stream_average_readings": AverageReadings,
    "stream_current_features": CurrentFeatures,
    "stream_late_readings": LateReadings,
    "stream_signal_freshness": SignalFreshness,
}

SESSION_OPTIONS = {
    # Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent streaming jobs from filling the checkpoint directory with intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_CLI_OPTION_BY_PARAM = {"export_dir": "--exports", "database": "--jdbc"}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loopwatch").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName(f"loopwatch {args.job}")
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )
    settings = read_settings(args.settings) if args.settings else Settings()
    db = Database(spark, **json.loads(args.jdbc.read_text())) if args.jdbc else None
    store = Store(
        DatabasePlant(db, args.data) if db else Plant(spark, args.data),
        args.store,
        settings,
    )

    result_df = (
        _run_stream(parser, args, store)
        if args.job in STREAMS
        else _run_job(parser, args, store, db)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def read_settings(path: Path) -> Settings:
    """Load settings from a JSON object whose fields override the defaults."""

    def lists_to_tuples(value: object) -> object:
        return tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value

    overrides = {
        name: lists_to_tuples(value)
        for name, value in json.loads(path.read_text()).items()
    }
    if "score_floor" in overrides:
        overrides["score_floor"] = _moment(overrides["score_floor"])
    return Settings(**overrides)


def _run_job(parser, args, store: Store, db: Database | None) -> DataFrame:
    """Run a batch job. Jobs that write get the store; reports read the plant with the store's updates applied."""
    parameters = inspect.signature(JOBS[args.job]).parameters
    available_kwargs = {
        "spark": store.spark,
        "source": store.plant if "store_dir" in parameters else store.current_plant(),
        "store_dir": store.folder,
        "settings": store.settings,
        "export_dir": args.exports,
        "database": db,
        "now": args.now,
    }
    for name, option in _CLI_OPTION_BY_PARAM.items():
        if (
            available_kwargs[name] is None
            and name in parameters
            and parameters[name].default is inspect.Parameter.empty
        ):
            parser.error(f"{args.job} needs {option}")
    return JOBS[args.job](
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in parameters
        }
    )


def _run_stream(parser, args, store: Store) -> DataFrame:
    if not args.watch or not args.store:
        parser.error(f"{args.job} needs --watch and --store")
    job = STREAMS[args.job](store)
    if args.grace is not None:
        if not isinstance(job, ScheduledScoring):
            parser.error(f"{args.job} has no runs for --grace to close")
        job.grace = timedelta(minutes=args.grace)
    job.run(job.watch(args.watch), args.every)
    if args.finish:
        job.finish()
    return job.result()


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    jobs = {**JOBS, **STREAMS}
    parser = argparse.ArgumentParser(
        prog="loopwatch",
        description="Anomaly scoring for industrial control loops.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", metavar="FOLDER", help="the plant's tables, as <table>.parquet"
    )
    parser.add_argument(
        "--store",
        metavar="FOLDER",
        help="where jobs write; without it a job is a trial run",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result, instead of showing it",
    )
    parser.add_argument(
        "--settings", metavar="FILE", type=Path, help="JSON with the settings to change"
    )
    parser.add_argument(
        "--jdbc",
        metavar="FILE",
        type=Path,
        help="JSON with url, options, schema and connections",
    )
    parser.add_argument("--exports", metavar="FOLDER", help="a folder of CSV exports")
    parser.add_argument("--now", type=_moment, help="stands in for the clock")
    stream_group = parser.add_argument_group("streams")
    stream_group.add_argument(
        "--watch", metavar="FOLDER", help="where the stream's files appear"
    )
    stream_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; without it, stop once caught up',
    )
    stream_group.add_argument(
        "--grace",
        metavar="MINUTES",
        type=float,
        help="close a run this long after the feed stops",
    )
    stream_group.add_argument(
        "--finish",
        action="store_true",
        help="the input is complete, so close its last run too",
    )
    return parser
