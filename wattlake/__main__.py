"""Command-line entry point: run ``python -m wattlake COMMAND`` or pass this file to spark-submit."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattlake.jobs import discover_jobs
from wattlake.plans.requests import BadRequest, query_catalog
from wattlake.plans.sql import open_for_sql
from wattlake.plans.update import DATASETS, UnknownDataset, update
from wattlake.session import cluster_session, local_session, create_literal_df
from wattlake.sources.landing import Landing
from wattlake.streaming import gas, power, weather
from wattlake.streaming.sink import run_available_now
from wattlake.warehouse.audit import refresh_registry, temporal_extents
from wattlake.warehouse.catalog import Catalog
from wattlake.warehouse.registry import REGISTRY
from wattlake.warehouse.store import list_datasets
from wattlake.warehouse.transfer import copy_dataset, export_csv
from wattlake.warehouse.upkeep import compact, find_unreferenced_folders

# Maps each stream name to its source landing table and writer function.
STREAMS = {
    "gas_arrivals": ("gas_flows", gas.append_arrivals),
    "gas_gauge": ("gas_flows", gas.update_gauge),
    "live_averages": ("power_series", power.update_averages),
    "live_weather": ("weather_grid", weather.append_unique),
}
MAX_DISPLAY_ROWS = 50


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattlake", description="An energy data warehouse on Apache Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine, in a session tuned for so many cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, *folders: str, has_result: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if has_result:
            subparser.add_argument(
                "--csv",
                metavar="FOLDER",
                help="export the whole result to a new folder",
            )
        return subparser

    add_command("jobs", "list the ready-made jobs", has_result=False)
    run_parser = add_command("run", "run a ready-made job", "landing")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--target", metavar="FOLDER", help="where a job that stores tables keeps them"
    )

    update_parser = add_command(
        "update", "bring datasets up to date", "landing", "store"
    )
    update_parser.add_argument(
        "datasets",
        nargs="*",
        metavar="DATASET",
        help=f"all if none of: {', '.join(DATASETS)}",
    )
    update_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the run's time in UTC"
    )
    update_parser.add_argument(
        "--begin",
        type=datetime.fromisoformat,
        help="load gas, power and weather from this time on",
    )
    update_parser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="load gas, power and weather before this time",
    )
    update_parser.add_argument(
        "--recreate", action="store_true", help="repeat one-time loads"
    )
    stream_parser = add_command(
        "stream", "work off newly landed files", "landing", "store", has_result=False
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=1 << 33,
        help="the input after which progress is saved",
    )

    sql_parser = add_command(
        "sql", "run SQL over the stored tables, named DATASET.TABLE", "store"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameters",
        type=json.loads,
        metavar="JSON",
        help="values of the statement's :markers",
    )
    add_command("request", "answer a JSON data request", "store").add_argument(
        "request", type=json.loads
    )

    add_command(
        "registry",
        "refresh descriptions, sizes and coverage of the datasets",
        "landing",
        "store",
    )
    add_command("extents", "show the time span of every stored table", "store")
    add_command("columns", "list the columns of every stored table", "store")
    add_command(
        "compact",
        "merge the files of many small loads and list the folders no longer used",
        "store",
    )
    add_command(
        "copy", "copy a dataset to another store", "store", "target", has_result=False
    ).add_argument("dataset")
    return parser


def _extract_words(text: str) -> set[str]:
    """Return the lowercase words in ``text``, used to skip the slow registration of unreferenced datasets."""
    return set(re.findall(r"\w+", text.lower()))


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Execute a parsed command and return its result, if any."""
    landing = Landing(spark, args.landing) if "landing" in args else None
    match args.command:
        case "run":
            kwargs = {"target": args.target} if args.target else {}
            return discover_jobs()[args.job](spark, args.landing, **kwargs)
        case "update":
            kwargs = {
                name: getattr(args, name)
                for name in ("now", "recreate", "begin", "end")
            }
            return update(landing, args.store, args.datasets, **kwargs).orderBy(
                "dataset"
            )
        case "stream":
            table, writer = STREAMS[args.stream]
            stream_df = landing.stream(table, maxBytesPerTrigger=args.batch_bytes)
            run_available_now(writer(stream_df, f"{args.store}/{args.stream}"))
        case "sql":
            open_for_sql(spark, args.store, wanted=_extract_words(args.statement))
            return spark.sql(args.statement, args=args.parameters)
        case "request":
            catalog = Catalog.of_store(
                spark, args.store, wanted=_extract_words(args.request.get("table", ""))
            )
            return query_catalog(catalog, args.request)
        case "registry":
            return refresh_registry(landing, args.store, datetime.now(UTC).date()).read(
                REGISTRY
            )
        case "extents":
            return temporal_extents(Catalog.of_store(spark, args.store)).orderBy(
                "schema_name", "table_name"
            )
        case "columns":
            return Catalog.of_store(spark, args.store).columns()
        case "compact":
            compacted = map(compact, list_datasets(spark, args.store).values())
            folders = [
                (folder,)
                for dataset in compacted
                for folder in find_unreferenced_folders(dataset)
            ]
            return create_literal_df(spark, folders, "unused_folder string")
        case "copy":
            source = Catalog.of_store(spark, args.store, wanted=[args.dataset])
            copy_dataset(
                source,
                args.dataset,
                Catalog(spark, "copy_"),
                f"{args.target}/{args.dataset}",
            )
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or export the full result as CSV."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run" and args.target:
        if "target" not in inspect.signature(discover_jobs()[args.job]).parameters:
            parser.error(f"{args.job} takes no --target")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattlake").setLevel(logging.INFO)
    spark = local_session(args.cores) if args.cores else cluster_session()
    try:
        result = execute(spark, args)
    except (AnalysisException, BadRequest, FileNotFoundError, UnknownDataset) as error:
        parser.exit(1, f"wattlake: {error}\n")
    if result is not None and args.csv:
        export_csv(result, args.csv)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=120)


if __name__ == "__main__":
    main()
