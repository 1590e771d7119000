"""CLI commands for batch jobs."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.cli.commands import (
    WIND_FACTOR_OPTION,
    Command,
    command,
    optional_option,
    required_option,
    seconds,
    stop_request,
)
from hazeline.jobs import lakes, training
from hazeline.jobs.archive import archive_old_days
from hazeline.jobs.flow import FlowLocations, run_flow
from hazeline.jobs.history_board import summarize_dashboard, build_history_dashboard
from hazeline.jobs.live_board import refresh_basic_board, refresh_volatility_board
from hazeline.jobs.publishing import publish_observations
from hazeline.models.evaluation import backtest_network, compare_tree_models
from hazeline.models.network import SequenceNetwork
from hazeline.models.network_training import TrainingSettings
from hazeline.models.trees import BOOSTED_SETTINGS, FOREST_SETTINGS
from hazeline.operators.features import get_complete_records
from hazeline.operators.responses import MESSAGE_FORMATS
from hazeline.operators.snapshots import ALL_CITIES
from hazeline.plans.catalog import QUERIES
from hazeline.sources.history import (
    infer_column_types,
    read_history,
    records_from_files,
)
from hazeline.sources.lake import read_lake
from hazeline.sources.tables import overwrite_table, stage_table
from hazeline.sources.topics import topic_at
from hazeline.storage import require_disjoint_paths

COMMANDS: list[Command] = []

_HISTORY_OPTION = required_option("--history", "CSV file or folder, or a Parquet table")
_LAKE_OPTION = required_option("--lake", "folder of scored events")
_TARGET_OPTION = required_option(
    "--target", "output folder; an earlier output is replaced"
)
_MODEL_NO_OPTION = optional_option(
    "--model-no", "number that the model stamps on every row it scores", type=int
)
_DASHBOARD_OPTION = required_option(
    "--board", "folder for the panels; earlier ones are replaced"
)

_PREVIEW_ROWS, _ALL_ROWS = 100, 2**30


def _show_report(report: DataFrame) -> None:
    """Print every row of a report. Use only for reports whose row count doesn't grow with the input."""
    report.show(_ALL_ROWS, truncate=False)


@command(
    COMMANDS,
    required_option("--responses", "Parquet table of logged service responses"),
    required_option("--topic", "kafka://host:port/name, or a folder"),
    optional_option(
        "--format", "message format", choices=list(MESSAGE_FORMATS), default="geo"
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish logged weather-service responses as JSON messages."""
    publish_observations(
        spark.read.parquet(args.responses), args.format, topic_at(args.topic)
    )


@command(COMMANDS, _HISTORY_OPTION, _TARGET_OPTION)
def load_history(spark: SparkSession, args: Namespace) -> None:
    """Store the history CSV as a typed Parquet table."""
    require_disjoint_paths(spark, args.history, args.target)
    overwrite_table(read_history(spark, args.history), args.target)


@command(COMMANDS, required_option("--history", "CSV file or folder"))
def infer_history(spark: SparkSession, args: Namespace) -> None:
    """Show which type each CSV column really has."""
    _show_report(infer_column_types(records_from_files(spark, args.history)))


@command(
    COMMANDS,
    _HISTORY_OPTION,
    required_option("--model", "folder for the model; an older one is replaced"),
    optional_option(
        "--trees", "number of trees", type=int, default=FOREST_SETTINGS["numTrees"]
    ),
    _MODEL_NO_OPTION,
)
def train_forest(spark: SparkSession, args: Namespace) -> None:
    """Train the version 1 model, a random forest on five readings."""
    training.train_forest(
        read_history(spark, args.history),
        args.model,
        model_no=args.model_no,
        numTrees=args.trees,
    )


@command(
    COMMANDS,
    _HISTORY_OPTION,
    required_option("--model", "folder for the model; an older one is replaced"),
    optional_option(
        "--trees", "number of trees", type=int, default=BOOSTED_SETTINGS["maxIter"]
    ),
    _MODEL_NO_OPTION,
)
def train_boosted(spark: SparkSession, args: Namespace) -> None:
    """Train the version 2 model, boosted trees on place, time and readings."""
    training.train_boosted(
        read_history(spark, args.history),
        args.model,
        model_no=args.model_no,
        maxIter=args.trees,
    )


@command(
    COMMANDS,
    _HISTORY_OPTION,
    required_option(
        "--artifacts", "folder for the network and the scaler; older ones are replaced"
    ),
    optional_option(
        "--epochs",
        "passes over the sequences",
        type=int,
        default=TrainingSettings.epochs,
    ),
    optional_option(
        "--shards",
        "tasks that train side by side; by default they follow from the number of records",
        type=int,
    ),
)
def train_network(spark: SparkSession, args: Namespace) -> None:
    """Train the version 3 model, a recurrent network on ten readings."""
    settings = TrainingSettings(args.epochs, shards=args.shards)
    _show_report(
        training.train_network(
            read_history(spark, args.history), args.artifacts, settings
        )
    )


@command(COMMANDS, _HISTORY_OPTION)
def compare_models(spark: SparkSession, args: Namespace) -> None:
    """Compare forest and boosted trees on the history's last 60 days."""
    _show_report(compare_tree_models(stage_table(read_history(spark, args.history))))


@command(
    COMMANDS,
    _HISTORY_OPTION,
    required_option("--model", "saved network"),
    _TARGET_OPTION,
)
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Measure a saved network's errors per location."""
    require_disjoint_paths(spark, args.history, args.target)
    records = get_complete_records(read_history(spark, args.history))
    overwrite_table(
        backtest_network(records, SequenceNetwork.load(spark, args.model)), args.target
    )


@command(
    COMMANDS,
    _LAKE_OPTION,
    _DASHBOARD_OPTION,
    optional_option("--city", "the selected city", default=ALL_CITIES),
    optional_option(
        "--coordinates", "Parquet table of city, lat, lon; gives the version 1 board"
    ),
    optional_option(
        "--every", "keep refreshing, with a pause of so many seconds", type=seconds
    ),
)
def live_board(spark: SparkSession, args: Namespace) -> None:
    """Refresh the live board from a lake."""
    _refresh_live_dashboard(spark, args)
    if args.every is not None:
        with stop_request() as stop_event:
            while not stop_event.wait(args.every.total_seconds()):
                _refresh_live_dashboard(spark, args)


def _refresh_live_dashboard(spark: SparkSession, args: Namespace) -> None:
    events = read_lake(spark, args.lake)
    if args.coordinates:
        panels = refresh_basic_board(
            events, spark.read.parquet(args.coordinates), args.board, args.city
        )
    else:
        panels = refresh_volatility_board(events, args.board, args.city)
    _show_report(panels["headline"])


@command(COMMANDS, _HISTORY_OPTION, _DASHBOARD_OPTION)
def history_board(spark: SparkSession, args: Namespace) -> None:
    """Build the worldwide history board."""
    _show_report(
        summarize_dashboard(
            build_history_dashboard(
                stage_table(read_history(spark, args.history)), args.board
            )
        )
    )


@command(
    COMMANDS,
    _LAKE_OPTION,
    required_option("--version", "version of the job that wrote the lake", type=int),
    required_option("--table", "the merged table, which may exist"),
)
def merge_lake(spark: SparkSession, args: Namespace) -> None:
    """Add the events of a lake that a merged table doesn't hold yet."""
    lakes.merge_lakes(spark, {args.version: args.lake}, args.table)


@command(
    COMMANDS,
    _LAKE_OPTION,
    _TARGET_OPTION,
    optional_option(
        "--report", "folder for the report per day; by default TARGET-report"
    ),
)
def compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a lake without the rows that replayed batches wrote twice."""
    report_path = args.report or f"{args.target.rstrip('/')}-report"
    for lake_path in (args.lake, args.target):
        require_disjoint_paths(spark, lake_path, report_path)
    daily_report = overwrite_table(
        lakes.compact_lake(spark, args.lake, args.target), report_path
    )
    _show_report(
        daily_report.selectExpr(
            "count(*) AS days",
            "sum(stored_rows) AS stored_rows",
            "sum(kept_rows) AS kept_rows",
        )
    )
    print(f"The report per day is in {report_path}.")


@command(
    COMMANDS,
    _LAKE_OPTION,
    required_option("--summaries", "table of daily summaries, which may exist"),
    required_option(
        "--cutoff",
        "the first UTC day that stays in the lake, as YYYY-MM-DD",
        type=date.fromisoformat,
    ),
)
def archive_lake(spark: SparkSession, args: Namespace) -> None:
    """Replace the events of a version 3 lake's old days by daily summaries per city."""
    archive_old_days(spark, args.lake, args.summaries, args.cutoff)


@command(
    COMMANDS,
    _LAKE_OPTION,
    required_option("--model", "saved forest or boosted trees"),
    _TARGET_OPTION,
    WIND_FACTOR_OPTION,
)
def rescore_lake(spark: SparkSession, args: Namespace) -> None:
    """Score a stored lake anew with a tree model."""
    lakes.rescore_lake(
        spark, args.lake, args.model, args.target, wind_factor=args.wind_factor
    )


@command(
    COMMANDS, _LAKE_OPTION, required_option("--model", "saved network"), _TARGET_OPTION
)
def backfill_lake(spark: SparkSession, args: Namespace) -> None:
    """Score a stored lake with the sequence network."""
    lakes.backfill_lake(spark, args.lake, args.model, args.target)


@command(COMMANDS, required_option("--config", "TOML file with the flow's locations"))
def flow(spark: SparkSession, args: Namespace) -> None:
    """Train, publish, score and refresh the board in one go."""
    _show_report(run_flow(spark, FlowLocations.from_file(args.config))["headline"])


@command(COMMANDS)
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries and what each is for."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{query_fn.__doc__}")


@command(
    COMMANDS,
    required_option(
        "--name", "a name from list-queries", choices=list(QUERIES), metavar="NAME"
    ),
    required_option("--tables", "folder with one NAME.parquet per table"),
    optional_option(
        "--target", "folder for the result; without it, the first rows are shown"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    if args.target is None:
        QUERIES[args.name](spark, args.tables).show(_PREVIEW_ROWS, truncate=False)
    else:
        require_disjoint_paths(spark, args.tables, args.target)
        overwrite_table(QUERIES[args.name](spark, args.tables), args.target)
