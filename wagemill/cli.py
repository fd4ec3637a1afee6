"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence

from wagemill.jobs import JOBS
from wagemill.session import build_session
from wagemill.storage.csv import export_csv
from wagemill.storage.warehouse import Warehouse


def _parse_yes_no(text: str) -> bool:
    if text not in ("yes", "no"):
        raise argparse.ArgumentTypeError("must be yes or no")
    return text == "yes"


_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: _parse_yes_no,
    Sequence[str]: lambda text: text.split(","),
    Mapping[str, str]: json.loads,
}


def _get_option_parser(annotation: object) -> Callable[[str], object] | None:
    """Return the parser for a type annotation, or None if unsupported. Optional types parse `any` as None."""
    type_args = typing.get_args(annotation)
    if type(None) not in type_args:
        return _OPTION_PARSERS.get(annotation)
    parse_value = _OPTION_PARSERS.get(type_args[0])
    return parse_value and (lambda text: None if text == "any" else parse_value(text))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="wagemill", description="Occupational wage and skills analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="folder of input tables or landed files, or a warehouse"
        )
        subparser.add_argument(
            "--parquet",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the result as this folder's current CSV export",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "warehouse":
                subparser.add_argument(
                    "--warehouse",
                    help="folder for stored tables (default: a throwaway one)",
                )
            elif parse_value := _get_option_parser(parameter.annotation):
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    type=parse_value,
                    default=parameter.default,
                    help="default: %(default)r",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result, or show the first rows if no output path is given."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    parquet_path = options.pop("parquet")
    csv_path = options.pop("csv")
    spark = build_session()
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    result_df = job(spark, **options)
    if parquet_path:
        result_df.write.parquet(parquet_path)
    if csv_path:
        export_csv(result_df, csv_path)
    if not (parquet_path or csv_path):
        result_df.show(truncate=100)
