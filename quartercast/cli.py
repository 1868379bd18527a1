"""Command-line entry points for scheduled jobs. Any failure exits with a non-zero status.

The report is written to the database configured by ``spark.quartercast.jdbc.*``, or to Parquet
in the output directory if no database is configured.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from quartercast.columns import EPS_FEED, INCOME_FEED, METRICS
from quartercast.jobs.outputs import Outputs
from quartercast.jobs.refresh import (
    forecast_from_last_refresh,
    refresh_from_lines,
    refresh_from_tables,
)
from quartercast.jobs.serving import promote, serve
from quartercast.model.boosting import ModelSettings
from quartercast.operators.csv_feed import number_lines
from quartercast.plans.catalog import named_queries
from quartercast.session import build_session
from quartercast.sources.csv_files import read_csv_text, stream_csv_text
from quartercast.sources.database import JdbcConfig
from quartercast.sources.tables import read_table
from quartercast.streaming.deliveries import CsvFileIngest

_PATH_OPTIONS = {
    "--data-dir": "folder that holds the input tables as <name>.parquet",
    "--output-dir": "folder that holds the job's tables and models",
    "--eps": "CSV file, folder or glob pattern of the EPS feed",
    "--income": "CSV file, folder or glob pattern of the income statement feed",
}
_QUERY_OPTIONS = ("output_dir", "companies", "metric")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the panel and model from the feed tables and overwrite the report."""
    refresh_from_tables(
        options.data_dir, _build_outputs(options), _build_model_settings(options)
    )


def _refresh_csv(options: argparse.Namespace) -> None:
    """Rebuild the panel and model from CSV files and append to the report."""
    outputs = _build_outputs(options)
    lines = number_lines(read_csv_text(outputs.spark, _get_csv_paths(options)))
    refresh_from_lines(lines, outputs, _build_model_settings(options))


def _forecast(options: argparse.Namespace) -> None:
    """Forecast the scenarios using the last successful refresh and write the results."""
    outputs = _build_outputs(options)
    scenarios = read_table(outputs.spark, options.data_dir, "scenarios")
    with outputs.lease():
        outputs.forecasts.overwrite(forecast_from_last_refresh(scenarios, outputs))


def _promote(options: argparse.Namespace) -> None:
    """Train a candidate and promote it if it outperforms the active model on recent periods."""
    promote(options.data_dir, _build_outputs(options)).show(truncate=False)


def _serve(options: argparse.Namespace) -> None:
    """Score with the active model and overwrite the report and forecasts."""
    serve(options.data_dir, _build_outputs(options))


def _list_obsolete_paths(options: argparse.Namespace) -> None:
    """List the directories of superseded tables and models for a retention job to delete."""
    for path in _build_outputs(options).obsolete_folders():
        print(path)


def _ingest_csv(options: argparse.Namespace) -> None:
    """Ingest the CSV files added to the two feed directories since the last run."""
    spark = build_session()
    stream_df = stream_csv_text(spark, _get_csv_paths(options))
    CsvFileIngest(spark, options.output_dir).start(
        stream_df, options.interval
    ).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query and show its first rows or save the full result."""
    query = named_queries()[options.name]
    query_kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    result = query(build_session(), options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _list_queries(_options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def _build_outputs(options: argparse.Namespace) -> Outputs:
    spark = build_session()
    return Outputs(spark, options.output_dir, JdbcConfig.from_settings(spark))


def _get_csv_paths(options: argparse.Namespace) -> dict[str, str]:
    return {EPS_FEED: options.eps, INCOME_FEED: options.income}


def _build_model_settings(options: argparse.Namespace) -> ModelSettings:
    return ModelSettings(trees=options.trees, max_depth=options.max_depth)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quartercast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, help=_PATH_OPTIONS[flag])
        return subparser

    for refresh in (
        add_command("refresh", _refresh, "--data-dir", "--output-dir"),
        add_command("refresh-csv", _refresh_csv, "--eps", "--income", "--output-dir"),
    ):
        refresh.add_argument("--trees", type=int, default=ModelSettings.trees)
        refresh.add_argument("--max-depth", type=int, default=ModelSettings.max_depth)
    add_command("forecast", _forecast, "--data-dir", "--output-dir")
    add_command("promote", _promote, "--data-dir", "--output-dir")
    add_command("serve", _serve, "--data-dir", "--output-dir")
    add_command("obsolete", _list_obsolete_paths, "--output-dir")
    ingest = add_command("ingest-csv", _ingest_csv, "--eps", "--income", "--output-dir")
    ingest.add_argument(
        "--interval", help="keep running, and look this often, as in '1 minute'"
    )
    query = add_command("query", _run_query, "--data-dir")
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the command list"
    )
    query.add_argument(
        "--output-dir", help="folder of the report, model and tables to use"
    )
    query.add_argument(
        "--companies", nargs="+", metavar="symbol", help="answer for these only"
    )
    query.add_argument("--metric", choices=METRICS, help="what to compare companies on")
    query.add_argument("--save", help="a new folder for the result, as Parquet")
    add_command("list", _list_queries)
    return parser
