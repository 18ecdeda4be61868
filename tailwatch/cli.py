"""Predict unscheduled aircraft interruptions: build tables, train models and score requests."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tailwatch.errors import InvalidInputError, TailwatchError
from tailwatch.jobs import (
    archive,
    corrections,
    quarantine,
    scoring,
    training,
    training_table,
)
from tailwatch.jobs.end_to_end import run_end_to_end
from tailwatch.jobs.refresh import refresh_training_table
from tailwatch.models.mllib_export import save_mllib_tree
from tailwatch.models.mllib_import import load_mllib_tree
from tailwatch.models.registry import Model, get_current_model, save_model
from tailwatch.operators.readings import READING_COLUMNS, parse_readings
from tailwatch.operators.requests import ANSWER_COLUMNS
from tailwatch.plans.catalog import named_queries
from tailwatch.session import build_session
from tailwatch.settings import Target, TrainingConfig
from tailwatch.sources.inputs import MAX_BATCH_BYTES
from tailwatch.sources.jdbc import DatabaseTable
from tailwatch.sources.locations import LocatedInputs
from tailwatch.sources.schemas import SCHEMAS
from tailwatch.sources.store import Store, Table
from tailwatch.streaming import interruptions, learning, sensors
from tailwatch.streaming import scoring as live

_CLI_OPTIONS = {
    "data": dict(
        metavar="DIR", help="folder that holds input tables as <name>.parquet"
    ),
    "sensor-files": dict(
        metavar="PLACE", help="Parquet table of files, or csv:<folder>"
    ),
    "utilization": dict(
        dest="aircraft_utilization",
        metavar="PLACE",
        help="Parquet, or jdbc:<address>#<table>",
    ),
    "interruptions": dict(
        dest="operation_interruptions",
        metavar="PLACE",
        help="Parquet, or jdbc:<address>#<table>",
    ),
    "requests": dict(
        dest="scoring_requests", metavar="PLACE", help="Parquet table of requests"
    ),
    "labeled-days": dict(
        metavar="PLACE", help="Parquet, or the output of a job that labels"
    ),
    "models": dict(
        dest="tree_models",
        metavar="PLACE",
        help="Parquet, or the output of a job that trains",
    ),
    "days": dict(
        metavar="DIR", help="use the output of refresh-table, not the raw sources"
    ),
    "recent": dict(
        metavar="PLACE", required=True, help="labelled rows that judge the candidate"
    ),
    "output": dict(metavar="DIR", required=True, help="the job's output folder"),
    "save-to": dict(
        dest="output", metavar="DIR", help="also store the result in this folder"
    ),
    "subsystem": dict(action="append", metavar="CODE", help="repeatable; default 3453"),
    "horizon": dict(
        type=int, default=Target.horizon_days, metavar="DAYS", help="default 7"
    ),
    "seed": dict(
        type=int, default=TrainingConfig.seed, help="decides the split and the folds"
    ),
    "strict": dict(action="store_true", help="fail if any input is invalid"),
    "compat": dict(action="store_true", help="use the compatibility rules"),
    "until": dict(
        type=datetime.fromisoformat, metavar="TIME", help="leave later arrivals out"
    ),
    "run-id": dict(
        help="the same id resumes; without one, only an unfinished run does"
    ),
    "jdbc-slices": dict(
        type=int, metavar="N", help="connections per database; default 8"
    ),
    "jdbc-option": dict(
        action="append", metavar="KEY=VALUE", help="repeatable; driver=..., say"
    ),
    "aircraft": dict(help="ask about one aircraft, together with --date"),
    "date": dict(help="year-month-day"),
    "every": dict(
        metavar="INTERVAL", help="such as '1 minute'; default: catch up, then stop"
    ),
    "batch-bytes": dict(
        type=int, metavar="N", help="most input per source and micro-batch"
    ),
    "buckets": dict(
        type=int, default=16, metavar="N", help="parts that the fleet is stored in"
    ),
    "learner": dict(
        metavar="DIR", required=True, help="the output of stream-retraining"
    ),
    "mllib-model": dict(metavar="DIR", required=True, help="a model in MLlib's format"),
    "table": dict(
        default="training_table", metavar="NAME", help="default training_table"
    ),
    "to": dict(metavar="DIR", required=True, help="a folder that does not exist yet"),
    "name": dict(help="leave out to list the choices"),
}
_RAW_SOURCE_OPTIONS = "data sensor-files utilization interruptions"
_STREAMING_OPTIONS = "output every batch-bytes"
_COMMANDS: dict[str, tuple[Callable, list[str]]] = {}


class CommandContext:
    """Configuration, inputs and output store resolved from a command's arguments."""

    def __init__(self, spark: SparkSession, args: Namespace):
        options = vars(args)
        self.spark, self.args = spark, args
        self.target = Target(
            tuple(options.get("subsystem") or Target.subsystems),
            options.get("horizon", Target.horizon_days),
        )
        self.training = TrainingConfig(seed=options.get("seed", TrainingConfig.seed))
        self.store = Store(spark, args.output) if options.get("output") else None
        # A single request reads few rows, so skip the table scan needed to partition a JDBC read.
        default_slices = 1 if options.get("aircraft") else DatabaseTable.slices
        self.inputs = LocatedInputs(
            spark,
            options.get("data"),
            {table: options.get(table) for table in SCHEMAS},
            None if args.command == "validate" else self.target.subsystems,
            extract_once=args.command != "score",
            max_batch_bytes=options.get("batch_bytes") or MAX_BATCH_BYTES,
            jdbc_slices=options.get("jdbc_slices") or default_slices,
            jdbc_options=dict(
                pair.partition("=")[::2] for pair in options.get("jdbc_option") or ()
            ),
        )

    def raw_sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the sensor files, KPI loads and interruption reports."""
        return self.inputs.files, self.inputs.utilization, self.inputs.interruptions

    def model(self) -> Model:
        """Return the current model from the input models table."""
        return get_current_model(self.inputs.models)

    def keep(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the result, first overwriting `table` with it if an output folder is set."""
        if self.store is None:
            return df
        with self.store.commit() as commit:
            commit.replace(table, df)
        return commit.read(table)


def _register_command(name: str, options: str) -> Callable:
    def decorator(handler: Callable) -> Callable:
        option_names = options.split()
        if {"utilization", "interruptions"} & set(option_names):
            option_names += ["jdbc-slices", "jdbc-option"]
        _COMMANDS[name] = handler, option_names
        return handler

    return decorator


@_register_command(
    "build-table", f"{_RAW_SOURCE_OPTIONS} output subsystem horizon strict compat"
)
def _build_table(run: CommandContext) -> DataFrame:
    """Build the labelled aircraft-day table from all input."""
    return training_table.build_training_table(
        run.store, *run.raw_sources(), run.target, run.args.strict, run.args.compat
    )


@_register_command("train", "data labeled-days output seed compat horizon")
def _train(run: CommandContext) -> DataFrame:
    """Tune, evaluate and store a decision tree."""
    return training.train_model(
        run.store,
        run.inputs.labeled_days,
        run.training,
        run.args.compat,
        run.target.horizon_days,
    )


@_register_command(
    "score", "data sensor-files utilization days models requests aircraft date save-to"
)
def _score(run: CommandContext) -> DataFrame:
    """Score a table of requests, or a single aircraft and date."""
    request_key = run.args.aircraft, run.args.date
    if request_key.count(None) == 1:
        raise TailwatchError("--aircraft and --date go together")
    inputs = run.inputs
    requests_df = (
        inputs.requests
        if None in request_key
        else scoring.create_single_request(run.spark, *request_key)
    )
    if run.args.days:
        days_snapshot = Store(run.spark, run.args.days).snapshot()
        scored_df = scoring.score_from_stored_days(
            requests_df, days_snapshot, run.model()
        )
    elif None in request_key:
        scored_df = scoring.answer_requests(
            requests_df, inputs.files, inputs.utilization, run.model()
        )
    else:
        scored_df = scoring.score_single_request(
            *request_key, inputs.files, inputs.utilization, run.model()
        )
    return run.keep(scoring.ANSWERS, scored_df.select(ANSWER_COLUMNS))


@_register_command(
    "run-all", f"{_RAW_SOURCE_OPTIONS} requests output subsystem horizon seed run-id"
)
def _run_all(run: CommandContext) -> DataFrame:
    """Build, train and score end to end, resuming after a restart."""
    tables = *run.raw_sources(), run.inputs.requests
    return run_end_to_end(run.store, *tables, run.target, run.training, run.args.run_id)


@_register_command("score-fleet", "data sensor-files utilization models output")
def _score_fleet(run: CommandContext) -> DataFrame:
    """Score every aircraft-day that has readings and KPIs."""
    return scoring.score_fleet(
        run.store, run.inputs.files, run.inputs.utilization, run.model()
    )


@_register_command(
    "refresh-table", f"{_RAW_SOURCE_OPTIONS} output subsystem horizon until"
)
def _refresh_table(run: CommandContext) -> DataFrame:
    """Incrementally merge new input into the labelled table."""
    return refresh_training_table(
        run.store, *run.raw_sources(), run.target, run.args.until
    )


@_register_command("merge-history", "data labeled-days output")
def _merge_history(run: CommandContext) -> DataFrame:
    """Merge labelled rows into the stored history."""
    return training_table.merge_into_history(run.store, run.inputs.labeled_days)


@_register_command("promote", "data labeled-days recent models output seed")
def _promote(run: CommandContext) -> DataFrame:
    """Retrain, and promote the new model if it performs better on recent rows."""
    recent_df = LocatedInputs(
        run.spark, None, {"labeled_days": run.args.recent}
    ).labeled_days
    history_df = run.inputs.labeled_days
    models_df = run.inputs.models
    return training.retrain_and_promote(
        run.store, history_df, recent_df, models_df, run.training
    )


@_register_command("import-model", "mllib-model output")
def _import_mllib_model(run: CommandContext) -> None:
    """Import a tree saved in MLlib's format."""
    with run.store.commit() as commit:
        save_model(
            commit,
            Model(commit.version, load_mllib_tree(run.spark, run.args.mllib_model)),
        )


@_register_command("export-model", "data models mllib-model")
def _export_mllib_model(run: CommandContext) -> None:
    """Save the current tree in MLlib's format."""
    save_mllib_tree(run.spark, run.model().tree, run.args.mllib_model)


@_register_command("validate", f"{_RAW_SOURCE_OPTIONS} labeled-days output strict")
def _validate(run: CommandContext) -> DataFrame:
    """Count the invalid rows in all inputs."""
    report_df = quarantine.validate_inputs(
        run.store, *run.raw_sources(), run.inputs.labeled_days
    )
    failed_checks = [
        f"{row.check_name} ({row.n_failed})"
        for row in report_df.collect()
        if not row.passed
    ]
    if run.args.strict and failed_checks:
        raise InvalidInputError(f"failed checks: {', '.join(failed_checks)}")
    return report_df


@_register_command("read-sensors", "data sensor-files output strict")
def _read_sensors(run: CommandContext) -> DataFrame:
    """Parse all sensor files into one table of readings."""
    readings_df = parse_readings(run.inputs.files, run.args.strict).select(
        READING_COLUMNS
    )
    try:
        return run.keep(Table("parsed_readings"), readings_df)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InvalidInputError(error.getMessageParameters()["errorMessage"]) from error


@_register_command("ingest", "data sensor-files output")
def _ingest(run: CommandContext) -> DataFrame:
    """Load new sensor files into a readings table."""
    return archive.ingest_archive(run.store, run.inputs.files)


@_register_command("quarantine", "data sensor-files output")
def _quarantine(run: CommandContext) -> DataFrame:
    """Quarantine malformed sensor lines."""
    return quarantine.quarantine_lines(run.store, run.inputs.files)


@_register_command("compact", "data sensor-files output")
def _compact_sensor_files(run: CommandContext) -> None:
    """Compact sensor files into fewer, larger ones, and print their folder."""
    print(archive.compact_archive(run.store, run.inputs.files))


@_register_command("upsert-kpis", "data utilization output")
def _upsert_kpis(run: CommandContext) -> DataFrame:
    """Upsert a warehouse load into the current KPI table."""
    return corrections.upsert_kpis(run.store, run.inputs.utilization)


@_register_command("merge-means", "data sensor-files output")
def _merge_means(run: CommandContext) -> DataFrame:
    """Merge files into the stored daily means; re-sent files replace earlier ones."""
    return corrections.merge_sensor_files(run.store, run.inputs.files)


@_register_command("stream-ingest", f"data sensor-files {_STREAMING_OPTIONS}")
def _stream_ingest(run: CommandContext) -> None:
    """Ingest a stream of sensor files, skipping duplicate deliveries."""
    files_stream = run.inputs.stream("sensor_files")
    sensors.start_sensor_ingest(
        run.store, files_stream, run.args.every
    ).awaitTermination()


@_register_command("stream-means", f"data sensor-files buckets {_STREAMING_OPTIONS}")
def _stream_means(run: CommandContext) -> None:
    """Keep daily sensor means up to date."""
    files_stream = run.inputs.stream("sensor_files")
    sensors.start_daily_means(
        run.store, files_stream, run.args.every, run.args.buckets
    ).awaitTermination()


@_register_command("stream-closed-days", f"data sensor-files {_STREAMING_OPTIONS}")
def _stream_finalized_days(run: CommandContext) -> None:
    """Maintain daily means that are finalized after two days."""
    files_stream = run.inputs.stream("sensor_files")
    sensors.start_closed_days(
        run.store, files_stream, every=run.args.every
    ).awaitTermination()


@_register_command(
    "stream-table", f"{_RAW_SOURCE_OPTIONS} subsystem horizon {_STREAMING_OPTIONS}"
)
def _stream_table(run: CommandContext) -> None:
    """Maintain the labelled table from three streams."""
    streams = map(run.inputs.stream, learning.SOURCES)
    learning.start_training_table(
        run.store, *streams, run.target, run.args.every
    ).awaitTermination()


@_register_command(
    "stream-score",
    f"data requests sensor-files utilization models {_STREAMING_OPTIONS}",
)
def _stream_score(run: CommandContext) -> None:
    """Score a stream of requests against static sources."""
    tables = (
        run.inputs.stream("scoring_requests"),
        run.inputs.files,
        run.inputs.utilization,
    )
    live.start_request_scoring(
        run.store, *tables, run.model(), run.args.every
    ).awaitTermination()


@_register_command(
    "stream-fleet", f"data sensor-files utilization models buckets {_STREAMING_OPTIONS}"
)
def _stream_fleet(run: CommandContext) -> None:
    """Maintain a status table with each aircraft's latest prediction."""
    sources = run.inputs.stream("sensor_files"), run.inputs.utilization, run.model()
    settings = {"every": run.args.every, "n_buckets": run.args.buckets}
    live.start_fleet_status(run.store, *sources, **settings).awaitTermination()


@_register_command(
    "stream-outcomes",
    f"data requests interruptions subsystem horizon {_STREAMING_OPTIONS}",
)
def _stream_outcomes(run: CommandContext) -> None:
    """Record the actual outcome within each request's prediction horizon."""
    streams = map(run.inputs.stream, ["scoring_requests", "operation_interruptions"])
    query = interruptions.start_request_outcomes(
        run.store, *streams, run.target, run.args.every
    )
    query.awaitTermination()


@_register_command("stream-windows", f"data interruptions {_STREAMING_OPTIONS}")
def _stream_windows(run: CommandContext) -> None:
    """Count interruptions per subsystem in sliding windows."""
    reports_stream = run.inputs.stream("operation_interruptions")
    query = interruptions.start_interruption_windows(
        run.store, reports_stream, every=run.args.every
    )
    query.awaitTermination()


@_register_command(
    "stream-retraining",
    f"{_RAW_SOURCE_OPTIONS} models subsystem horizon {_STREAMING_OPTIONS}",
)
def _stream_retraining(run: CommandContext) -> None:
    """Maintain the labelled table, and promote better models as labels become final."""
    tables = *map(run.inputs.stream, learning.SOURCES), run.inputs.models
    query = learning.start_retraining(
        run.store, *tables, run.target, every=run.args.every
    )
    query.awaitTermination()


@_register_command("stream-live-score", f"data requests learner {_STREAMING_OPTIONS}")
def _stream_live_score(run: CommandContext) -> None:
    """Score a stream of requests with the latest model from stream-retraining."""
    requests_stream = run.inputs.stream("scoring_requests")
    retraining_store = Store(run.spark, run.args.learner)
    learning.start_live_scoring(
        run.store, requests_stream, retraining_store, run.args.every
    ).awaitTermination()


@_register_command("query", "name data save-to")
def _run_query(run: CommandContext) -> DataFrame | None:
    """Run a named query, or list the available queries."""
    queries, name = named_queries(), run.args.name
    if name is None:
        print(
            "\n".join(
                f"{query_name:30}{query.__doc__}"
                for query_name, query in queries.items()
            )
        )
        return None
    if name not in queries:
        raise TailwatchError(f"there is no query named {name}")
    if run.args.data is None:
        raise TailwatchError("a query needs --data")
    return run.keep(Table(name), queries[name](run.spark, run.args.data))


@_register_command("show", "output name")
def _show_table(run: CommandContext) -> DataFrame | None:
    """Preview a table in an output folder, or list the Parquet folders of all its tables."""
    snapshot = run.store.snapshot()
    if run.args.name:
        return snapshot.read(Table(run.args.name))
    for name in snapshot.table_names():
        print(name, *snapshot.folders(Table(name)), sep="\n  ")
    return None


@_register_command("export-table", "output table to")
def _export_table(run: CommandContext) -> None:
    """Export the current rows of a table to a new folder as plain Parquet."""
    try:
        run.store.read(Table(run.args.table)).write.parquet(run.args.to)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        raise TailwatchError(f"{run.args.to} exists already") from error


@_register_command("consolidate", "output")
def _compact_output(run: CommandContext) -> None:
    """Compact the small files left in an output folder by repeated appends."""
    with run.store.commit() as commit:
        for name in commit.table_names():
            commit.consolidate(Table(name))


@_register_command("unused", "output")
def _list_obsolete_files(run: CommandContext) -> None:
    """List the obsolete paths in an output folder."""
    print("\n".join(run.store.unused_paths()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tailwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tailwatch").setLevel(logging.INFO)
    try:
        result = _COMMANDS[args.command][0](CommandContext(build_session(), args))
    except TailwatchError as error:
        print(f"tailwatch: {error}", file=sys.stderr)
        return 1
    if result is not None and args.rows > 0:
        result.show(args.rows, truncate=False)
    return 0
