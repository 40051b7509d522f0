"""Command-line interface with one subcommand per job.

Each command is a function. Its keyword parameters become options and its docstring the help text.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wagemill.errors import JobError
from wagemill.models.least_squares import fit_least_squares
from wagemill.models.robust import fit_huber
from wagemill.models.scoring import Scorer, load_scorer
from wagemill.models.serving import ServingFolder
from wagemill.models.training import retrain, train_category_model
from wagemill.plans.backfill import backfill_snapshot, merge_csv
from wagemill.plans.compaction import SMALL_FILE_ROWS, compact_table
from wagemill.plans.daily import run_daily_pipeline
from wagemill.plans.history import SummaryHistory
from wagemill.plans.incremental import RunningSummary
from wagemill.plans.predict import PredictionTables, predict_batch
from wagemill.plans.publish import publish_csv
from wagemill.plans.replay import replay_quarantine
from wagemill.plans.snapshots import describe_snapshots, write_snapshots
from wagemill.plans.warehouse import (
    SALARY_TABLE,
    append_new_files,
    append_staged,
    refresh_warehouse,
)
from wagemill.registry import discover_queries
from wagemill.schemas import (
    INGESTED_SALARY_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    DB_REJECTED_DELIVERY_SCHEMA,
    REJECTED_DELIVERY_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
    SALARY_FIELDS,
    SERVED_REPLY_SCHEMA,
    select_fields,
)
from wagemill.session import build_session
from wagemill.sources.jdbc import JdbcTable
from wagemill.sources.locations import (
    open_table,
    open_topic,
    open_warehouse,
    read_table,
)
from wagemill.sources.refusals import GuardedTable
from wagemill.sources.tables import TableFiles
from wagemill.sources.topics import FolderTopic, stream_folder
from wagemill.streaming.database import start_database_ingest
from wagemill.streaming.ingest import start_ingest
from wagemill.streaming.predict import start_predictions, start_serving
from wagemill.streaming.watch import (
    await_all,
    start_request_monitoring,
    start_topic_monitoring,
)

_TABLE_HELP = "a folder or jdbc:...#TABLE[:SPLIT_COLUMN]"
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat},
}
_OPTION_HELP = {
    "checkpoint": "folder for the stream's progress; reuse it to continue",
    "countries": "table of country codes; given one, the model uses all eleven features",
    "csv": "CSV files, or a *.parquet archive of their records",
    "data": "folder with the tables as NAME.parquet",
    "day": "a UTC date, as YYYY-MM-DD",
    "doubtful": "SQL condition for rows that the database may refuse; it only saves time",
    "every": "keep running, one batch per interval ('1 minute'); default: stop after the backlog",
    "history": "folder of the pay history",
    "log": f"the prediction log: {_TABLE_HELP}",
    "messages": "a folder topic, or a Parquet copy of a topic's deliveries",
    "model": "folder of a model, as the train command writes it",
    "name": "a name printed by the list command",
    "output": "folder to write to",
    "quarantine": f"table for the rejects: {_TABLE_HELP}",
    "replies": f"table for the replies: {_TABLE_HELP}",
    "requests": "Parquet folder with request_id, received_at and body",
    "robust": "fit with the Huber loss instead of least squares",
    "run_id": "name of this run, such as its date; give the same one to retry",
    "salaries": f"the salary table: {_TABLE_HELP}",
    "serving": "folder of the model in use; give it to the answer command as its model",
    "single_line": "no CSV field holds a line break, which saves a pass over the files",
    "small_rows": "a file with fewer rows is small",
    "snapshots": "folder of the three snapshots",
    "stage": "the staging folder",
    "table": "folder of a table",
    "topic": "a folder or kafka://HOST:PORT/TOPIC",
    "warehouse": "a folder, catalog:NAMESPACE or jdbc:...",
    "work": "folder for progress, snapshots and staging; the same every day",
}


def publish(
    spark: SparkSession, *, csv: str, topic: str, single_line: bool = False
) -> None:
    """Publish every record of a CSV export to the salary topic."""
    publish_csv(spark, csv, open_topic(spark, topic), multi_line=not single_line)


def ingest(
    spark: SparkSession,
    *,
    topic: str,
    salaries: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Consume the salary topic into the salary table."""
    salary_table = open_table(spark, salaries, INGESTED_SALARY_SCHEMA)
    quarantine_table = open_table(spark, quarantine, REJECTED_DELIVERY_SCHEMA)
    stream = start_ingest(
        open_topic(spark, topic), salary_table, quarantine_table, checkpoint, every
    )
    stream.awaitTermination()


def ingest_database(
    spark: SparkSession,
    *,
    topic: str,
    salaries: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
    doubtful: str = "false",
) -> None:
    """Consume the salary topic into an existing database table, quarantining rejected rows."""
    table = open_table(spark, salaries, INGESTED_SALARY_SCHEMA)
    if not isinstance(table, JdbcTable):
        raise JobError("the salary table must be given as jdbc:...#TABLE")
    source = open_topic(spark, topic)
    sink = GuardedTable(table, expr(doubtful))
    quarantine_table = open_table(spark, quarantine, DB_REJECTED_DELIVERY_SCHEMA)
    start_database_ingest(
        source, sink, quarantine_table, checkpoint, every
    ).awaitTermination()


def replay(spark: SparkSession, *, quarantine: str, salaries: str) -> None:
    """Repair number formatting in quarantined messages and load the repaired records."""
    replay_quarantine(
        _open_table_files(spark, quarantine),
        open_table(spark, salaries, INGESTED_SALARY_SCHEMA),
    )


def compact(
    spark: SparkSession, *, table: str, small_rows: int = SMALL_FILE_ROWS
) -> None:
    """Compact a table's small files and list the replaced files, which can be deleted."""
    files = _open_table_files(spark, table)
    compact_table(files, small_rows)
    for name in files.replaced():
        print(f"{table}/{name}")


def snapshot(spark: SparkSession, *, salaries: str, log: str, snapshots: str) -> None:
    """Write the salary, prediction and summary snapshots."""
    written_snapshots = write_snapshots(
        read_table(spark, salaries), read_table(spark, log), snapshots
    )
    describe_snapshots(list(written_snapshots.values())).show(truncate=False)


def refresh(spark: SparkSession, *, snapshots: str, stage: str, warehouse: str) -> None:
    """Recreate the three warehouse tables from the snapshots."""
    for result in refresh_warehouse(
        spark, snapshots, stage, open_warehouse(spark, warehouse)
    ):
        print(
            f"{result.table.name}: {result.table_rows} loaded, {result.quarantined_rows} quarantined"
        )


def daily(
    spark: SparkSession,
    *,
    run_id: str,
    csv: str,
    topic: str,
    salaries: str,
    log: str,
    work: str,
    warehouse: str,
    single_line: bool = False,
) -> None:
    """Run the daily pipeline: publish, ingest, snapshot and refresh."""
    report_df = run_daily_pipeline(
        spark,
        run_id,
        csv_location=csv,
        topic=open_topic(spark, topic),
        salary_table=open_table(spark, salaries, INGESTED_SALARY_SCHEMA),
        prediction_log=read_table(spark, log),
        work_folder=work,
        warehouse=open_warehouse(spark, warehouse),
        multi_line=not single_line,
    )
    report_df.show(truncate=False)


def load(spark: SparkSession, *, run_id: str, stage: str, warehouse: str) -> None:
    """Append a staged Parquet export to the warehouse salary table, matching columns by name."""
    append_staged(spark, stage, open_warehouse(spark, warehouse), SALARY_TABLE, run_id)


def load_new(spark: SparkSession, *, stage: str, warehouse: str) -> None:
    """Incrementally load new staged Parquet files into the warehouse salary table."""
    file_count = append_new_files(
        spark, stage, open_warehouse(spark, warehouse), SALARY_TABLE
    )
    print(f"{file_count} new files loaded")


def backfill(
    spark: SparkSession, *, csv: str, output: str, single_line: bool = False
) -> None:
    """Write a cleaned all_data snapshot directly from a CSV export."""
    backfill_snapshot(spark, csv, output, multi_line=not single_line)


def merge(
    spark: SparkSession, *, csv: str, salaries: str, single_line: bool = False
) -> None:
    """Insert records from a redelivered export that are missing from the salary table."""
    table = open_table(
        spark,
        salaries,
        select_fields(read_table(spark, salaries).schema, *SALARY_FIELDS),
    )
    print(
        f"{merge_csv(spark, csv, table, multi_line=not single_line).count()} records inserted"
    )


def summarize(spark: SparkSession, *, salaries: str, output: str) -> None:
    """Incrementally update a stored pay summary with rows above its row_id high-water mark."""
    RunningSummary(spark, output).merge(read_table(spark, salaries))


def record_history(
    spark: SparkSession, *, salaries: str, messages: str, history: str
) -> None:
    """Add new messages to the pay history, seeding it with earlier salaries on the first run."""
    summary_history = SummaryHistory(spark, history)
    summary_history.open(read_table(spark, salaries))
    summary_history.add(FolderTopic(spark, messages).read())


def as_of(
    spark: SparkSession, *, history: str, day: date, output: str | None = None
) -> None:
    """Preview the pay summary as of a given date, or write it to a new directory."""
    _show_or_write(SummaryHistory(spark, history).as_of(day), output)


def train(
    spark: SparkSession,
    *,
    salaries: str,
    model: str,
    robust: bool = False,
    countries: str | None = None,
) -> None:
    """Fit a linear model on six or all eleven features and save it to a new directory."""
    salaries_df = read_table(spark, salaries)
    if countries is None:
        fit = retrain(salaries_df, model, fit_huber if robust else fit_least_squares)
        fit.terms(spark).show(truncate=False)
    elif robust:
        raise JobError("only the six-feature model can be fitted with the Huber loss")
    else:
        train_category_model(salaries_df, read_table(spark, countries), model)


def deploy(spark: SparkSession, *, model: str, serving: str) -> None:
    """Deploy a saved model of either type. Running streams load it on their next batch."""
    print(f"release {ServingFolder(spark, serving).put_in_use(model)} is in use")


def predict(
    spark: SparkSession,
    *,
    run_id: str,
    requests: str,
    model: str,
    replies: str,
    log: str,
    quarantine: str,
) -> None:
    """Score and log a batch of prediction requests."""
    tables = _open_prediction_tables(spark, replies, log, quarantine)
    predict_batch(
        read_table(spark, requests), load_scorer(spark, model), tables, run_id
    )


def answer(
    spark: SparkSession,
    *,
    requests: str,
    model: str,
    replies: str,
    log: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Score and log a stream of request files using a fixed or the currently deployed model."""
    requests_df = stream_folder(spark, requests, REQUEST_SCHEMA)
    release_store = ServingFolder(spark, model)
    if release_store.current_release() is None:
        tables = _open_prediction_tables(spark, replies, log, quarantine)
        stream = start_predictions(
            requests_df, load_scorer(spark, model), tables, checkpoint, every
        )
    else:
        tables = _open_prediction_tables(
            spark, replies, log, quarantine, SERVED_REPLY_SCHEMA
        )
        stream = start_serving(requests_df, release_store, tables, checkpoint, every)
    stream.awaitTermination()


def watch_salaries(
    spark: SparkSession,
    *,
    topic: str,
    salaries: str,
    output: str,
    every: str | None = None,
) -> None:
    """Monitor the topic, updating its archive, pay summary, health, bursts and pay alerts."""
    await_all(
        start_topic_monitoring(
            open_topic(spark, topic), read_table(spark, salaries), output, every
        )
    )


def watch_predictions(
    spark: SparkSession,
    *,
    requests: str,
    model: str,
    output: str,
    every: str | None = None,
) -> None:
    """Monitor the six-feature model's predictions over a one-day sliding window."""
    requests_df = stream_folder(spark, requests, REQUEST_SCHEMA)
    start_request_monitoring(
        requests_df, Scorer.load(spark, model), output, every
    ).awaitTermination()


def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query and preview the result or write it to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise JobError(f"there is no query {name!r}; the list command names them all")
    _show_or_write(queries[name](spark, data), output)


_COMMANDS: tuple[Callable[..., None], ...] = (
    publish,
    ingest,
    ingest_database,
    replay,
    compact,
    snapshot,
    refresh,
    daily,
    load,
    load_new,
    backfill,
    merge,
    summarize,
    record_history,
    as_of,
    train,
    deploy,
    predict,
    answer,
    watch_salaries,
    watch_predictions,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:27}{query_fn.__doc__}")
        return 0
    try:
        command(build_session(f"wagemill {command.__name__}"), **options)
    except JobError as error:
        print(f"wagemill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagemill", description="Salary data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(name)}",
                default=argparse.SUPPRESS,
                required=parameter.default is parameter.empty,
                help=_OPTION_HELP[name],
                **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )
    subparsers.add_parser("list", help="Name and describe all queries.").set_defaults(
        command=None
    )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=60)
    else:
        df.write.parquet(output)


def _open_table_files(spark: SparkSession, location: str) -> TableFiles:
    if location.startswith("jdbc:"):
        raise JobError("only a table in a folder can be rewritten")
    return TableFiles(spark, location)


def _open_prediction_tables(
    spark: SparkSession,
    replies: str,
    log: str,
    quarantine: str,
    reply_schema: StructType = REPLY_SCHEMA,
) -> PredictionTables:
    return PredictionTables(
        open_table(spark, replies, reply_schema),
        open_table(spark, log, PREDICTION_LOG_SCHEMA),
        open_table(spark, quarantine, REJECTED_REQUEST_SCHEMA),
    )
