"""Load fencing results into a lakehouse, keep its tables up to date, and query them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pistelake import schemas
from pistelake.catalog import discover_queries
from pistelake.operators.confined_sql import run_sandboxed_sql
from pistelake.plans.bronze.inspection import schema_json
from pistelake.plans.facts.entries import entries
from pistelake.plans.ingest.loader import Loader
from pistelake.plans.ingest.staging import import_batches
from pistelake.plans.lakehouse.builds import Lakehouse
from pistelake.plans.models import (
    athlete_returns,
    bout_outcomes,
    field_sizes,
    segments,
    uid_linkage,
)
from pistelake.plans.reports import views
from pistelake.plans.silver.maintenance import compute_control_totals, export_json
from pistelake.session import build_session
from pistelake.sources.inputs import read_archive, read_parquet
from pistelake.sources.lake import Lake
from pistelake.streaming.jobs import StreamJob, read_parquet_stream
from pistelake.streaming.landing import ResponseIngestion
from pistelake.streaming.leaderboard import WinsLeaderboard
from pistelake.streaming.monitoring import FetchHealth, LoadProgress, ThrottleEpisodes
from pistelake.streaming.silver import CompetitionsUpsert, UnrecordedEventsMonitor

_STREAM_JOBS: dict[str, type[StreamJob]] = {
    "landing": ResponseIngestion,
    "fetch-health": FetchHealth,
    "throttle-episodes": ThrottleEpisodes,
    "load-progress": LoadProgress,
    "competitions": CompetitionsUpsert,
    "unrecorded-watch": UnrecordedEventsMonitor,
    "wins-leaderboard": WinsLeaderboard,
}
_MODELS = {
    "bout-outcomes": lambda silver, folder: bout_outcomes.predict_bouts(
        silver, folder
    ).predictions,
    "athlete-returns": lambda silver, folder: athlete_returns.predict_returns(
        entries(silver), folder
    ).predictions,
    "field-sizes": lambda silver, folder: field_sizes.forecast_sizes(
        silver, folder
    ).predictions,
    "uid-linkage": lambda silver, folder: uid_linkage.link_entrants(
        silver, folder
    ).predictions,
    "segments": lambda silver, folder: segments.segment_athletes(
        entries(silver), folder
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On failure, the process exits with a traceback and a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pistelake").setLevel(logging.INFO)
    args.run(args)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:32}{inspect.getdoc(query)}")


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a query against an input table directory or a lakehouse."""
    _write_or_show(discover_queries()[args.name](build_session(), args.tables), args)


def _cmd_inspect(args: argparse.Namespace) -> None:
    """Show the rows or the schema of Parquet files."""
    df = read_parquet(build_session(), args.path)
    if args.schema:
        print(schema_json(df))
    else:
        _write_or_show(df, args)


def _cmd_plan(args: argparse.Namespace) -> None:
    """List the ids to fetch in a range, excluding those marked as bad in the ledger."""
    _write_or_show(
        Loader.in_folder(build_session(), args.folder).plan_range(
            args.id_lo, args.id_hi
        ),
        args,
    )


def _cmd_load(args: argparse.Namespace) -> None:
    """Ingest the logged responses for an id range as one batch and add any bad ids to the ledger."""
    spark = build_session()
    fetch_log = read_parquet(spark, args.log, schemas.FETCH_LOG)
    _write_or_show(
        Loader.in_folder(spark, args.folder).load_range(
            fetch_log, args.id_lo, args.id_hi, args.prefix
        ),
        args,
    )


def _import(args: argparse.Namespace) -> None:
    """Copy staged batches into the lake, ordered by id range."""
    spark = build_session()
    lake = Loader.in_folder(spark, args.folder).lake
    report = import_batches(
        Lake(spark, args.staging), lake, args.prefix, others=args.all, into=args.into
    )
    _write_or_show(report.imported.orderBy("import_order"), args)


def _cmd_convert(args: argparse.Namespace) -> None:
    """Migrate batches with legacy schemas into the lake as one batch, preserving all fields."""
    spark = build_session()
    Loader.in_folder(spark, args.folder).lake.add_batch(
        args.name, Lake(spark, args.batches).read_every_field()
    )


def _cmd_refresh(args: argparse.Namespace) -> None:
    """Rebuild the silver tables, the quarantine and both reports from bronze."""
    spark = build_session()
    lake = (
        Lake(spark, args.bronze)
        if args.bronze
        else Loader.in_folder(spark, args.folder).lake
    )
    Lakehouse(spark, args.folder).refresh(lake)


def _cmd_update(args: argparse.Namespace) -> None:
    """Merge newly ingested batches into the existing tables and rewrite both reports."""
    spark = build_session()
    lakehouse = Lakehouse(spark, args.folder)
    if args.history:
        lakehouse.adopt(read_archive(spark, args.history))
    lakehouse.update(Lake(spark, args.bronze))


def _cmd_compact(args: argparse.Namespace) -> None:
    """Rewrite the results table, dropping exact duplicates."""
    Lakehouse(build_session(), args.folder).compact()


def _cmd_export(args: argparse.Namespace) -> None:
    """Export the results as JSON Lines and read them back to compute control totals per competition."""
    results = Lakehouse(build_session(), args.folder).results.read()
    _write_or_show(compute_control_totals(export_json(results, args.target)), args)


def _cmd_train(args: argparse.Namespace) -> None:
    """Train a model on the silver tables, save it, and output its predictions."""
    _write_or_show(
        _MODELS[args.name](read_archive(build_session(), args.folder), args.target),
        args,
    )


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run a SQL query against bronze, the silver tables, their flattened views and both reports."""
    spark = build_session()
    view_names = views.publish_views(
        Lakehouse(spark, args.folder).silver(),
        Loader.in_folder(spark, args.folder).lake,
    )
    _write_or_show(run_sandboxed_sql(spark, args.statement, view_names), args)


def _cmd_stream(args: argparse.Namespace) -> None:
    """Run a streaming job, either once over the available files or continuously as new files arrive."""
    spark = build_session()
    job = _create_stream_job(spark, args)
    job.start(
        read_parquet_stream(spark, args.source, job.source_schema), args.every
    ).awaitTermination()
    _write_or_show(job.result(), args)


def _create_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_class = _STREAM_JOBS[args.name]
    state_dir = f"{args.folder}/streams/{args.name}"
    if job_class is ResponseIngestion:
        loader = Loader.in_folder(spark, args.folder)
        return ResponseIngestion(spark, state_dir, loader.ledger.ids(), loader.lake)
    if job_class is LoadProgress:
        if not args.runs:
            raise SystemExit("the stream load-progress needs --runs")
        return LoadProgress(
            spark, state_dir, read_parquet(spark, args.runs, schemas.LOAD_RUNS)
        )
    return job_class(spark, state_dir)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pistelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    folder_args = argparse.ArgumentParser(add_help=False)
    folder_args.add_argument("folder", help="the lakehouse folder")
    id_range_args = argparse.ArgumentParser(add_help=False)
    id_range_args.add_argument("id_lo", type=int, help="the first competition id")
    id_range_args.add_argument("id_hi", type=int, help="the id after the last one")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    add_command("list", _cmd_list)
    query_parser = add_command("query", _cmd_query, output_args)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="as shown by 'list'",
    )
    query_parser.add_argument(
        "tables", help="the folder of input tables, or a lakehouse folder"
    )

    inspect_parser = add_command("inspect", _cmd_inspect, output_args)
    inspect_parser.add_argument("path", help="a Parquet file or folder")
    inspect_parser.add_argument(
        "--schema", action="store_true", help="print the schema as JSON instead of rows"
    )

    add_command("plan", _cmd_plan, folder_args, id_range_args, output_args)
    load_parser = add_command(
        "load", _cmd_load, folder_args, id_range_args, output_args
    )
    load_parser.add_argument("prefix", help="the start of the batch's name")
    load_parser.add_argument("--log", required=True, help="the request log, as Parquet")

    import_parser = add_command("import", _import, folder_args, output_args)
    import_parser.add_argument("staging", help="the folder of staged batches")
    import_parser.add_argument(
        "--prefix",
        default="initial",
        help="import the batches whose name starts with this",
    )
    import_parser.add_argument(
        "--all",
        action="store_true",
        help="import all other batches too, after these and by name",
    )
    import_parser.add_argument(
        "--into",
        help="a folder of the lake for these batches, if others have the same names",
    )

    convert_parser = add_command("convert", _cmd_convert, folder_args)
    convert_parser.add_argument("batches", help="the folder of old batches")
    convert_parser.add_argument("name", help="the name of the new batch")

    refresh_parser = add_command("refresh", _cmd_refresh, folder_args)
    refresh_parser.add_argument(
        "--bronze", help="build from these batches instead of the lakehouse's own"
    )
    update_parser = add_command("update", _cmd_update, folder_args)
    update_parser.add_argument("bronze", help="the folder of new batches")
    update_parser.add_argument(
        "--history",
        help="a folder with the archive tables, to start from if there are no tables yet",
    )

    add_command("compact", _cmd_compact, folder_args)
    add_command("export", _cmd_export, folder_args, output_args).add_argument(
        "target", help="a new folder for the JSON files"
    )

    train_parser = add_command("train", _cmd_train, folder_args, output_args)
    train_parser.add_argument("name", choices=list(_MODELS))
    train_parser.add_argument("target", help="a new folder for the model")

    add_command("sql", _cmd_sql, folder_args, output_args).add_argument(
        "statement", help="a SELECT statement"
    )

    stream_parser = add_command("stream", _cmd_stream, folder_args, output_args)
    stream_parser.add_argument("name", choices=list(_STREAM_JOBS))
    stream_parser.add_argument(
        "source", help="the folder in which log files or bronze batches arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep looking for files at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--runs", help="the table of runs, for load-progress")
    return parser
