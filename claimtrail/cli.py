"""Command-line interface: one subcommand per job, with its keyword-only arguments as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimtrail.adhoc import register_views
from claimtrail.codes import StudyCodes
from claimtrail.plans.catalogue import JOBS, Job
from claimtrail.session import build_session
from claimtrail.sources.claims import Claims, ClaimsFolder
from claimtrail.sources.workspace import Workspace

log = logging.getLogger(__name__)


def sql(
    spark: SparkSession,
    data_dir: Claims,
    *,
    query: str,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run a Spark SQL query with the input and workspace tables registered as views."""
    register_views(spark, data_dir, workspace)
    return spark.sql(query)


COMMANDS = {**JOBS, "sql": sql}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show its first rows or write the full result to a directory."""
    args = build_parser().parse_args(argv)
    spark = start(args)
    saved_workspace = Workspace(spark, *args.saved) if args.saved else None
    claims = ClaimsFolder(spark, args.data_dir, dict(args.input), saved_workspace)
    for schema_issue in claims.problems():
        log.warning("Unexpected schema in %s", schema_issue)
    run(spark, COMMANDS[args.job], claims, args)


def build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--input",
        action="append",
        nargs=2,
        default=[],
        metavar=("TABLE", "NAME"),
        help="read an input table from the catalog, as in: mx_claims raw.medical",
    )
    source_parser.add_argument(
        "--saved",
        nargs=2,
        metavar=("DATABASE", "PATH"),
        help="read the cohort's lines from this workspace's base table, not from the claims",
    )
    summary = "Cohort analytics on medical and pharmacy claims."
    return job_parser("claimtrail", summary, COMMANDS, [source_parser])


def job_parser(
    program: str,
    summary: str,
    jobs: Mapping[str, Job],
    parents: Sequence[argparse.ArgumentParser] = (),
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, each inheriting the options of ``parents``."""
    parser = argparse.ArgumentParser(program, description=summary)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for option in _options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_argparse_kwargs(option)
            )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="write it as CSV, not Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
    return parser


def start(args: argparse.Namespace) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimtrail").setLevel(logging.INFO)
    return build_session(args.master)


def run(
    spark: SparkSession, job: Job, data_dir: Claims, args: argparse.Namespace
) -> None:
    """Run a job with its parsed options, then show the result or write it as CSV or Parquet."""
    options = {option.name: getattr(args, option.name) for option in _options(job)}
    if options.get("workspace"):
        options["workspace"] = Workspace(spark, *options["workspace"])
    result_df = job(spark, data_dir, **options)
    if not args.output:
        result_df.show(args.show, truncate=False)
    elif args.csv:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result_df.write.csv(args.output, header=True, escape='"', **whitespace_options)
    else:
        result_df.write.parquet(args.output)


def _options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _argparse_kwargs(option: inspect.Parameter) -> dict:
    """Return the ``add_argument`` kwargs for a job's keyword-only parameter."""
    default = option.default
    if option.name == "workspace":
        return {
            "nargs": 2,
            "metavar": ("DATABASE", "PATH"),
            "help": "where tables are stored",
        }
    if isinstance(default, StudyCodes):
        return {
            "type": _read_codes,
            "default": default,
            "help": "a JSON file of other code lists",
        }
    if default is option.empty or default is None:
        return {"required": default is option.empty}
    if isinstance(default, bool):
        return {"action": "store_true"}
    type_kwargs = (
        {"nargs": "*"} if isinstance(default, tuple) else {"type": type(default)}
    )
    return {**type_kwargs, "default": default, "help": "default: %(default)s"}


def _read_codes(path: str) -> StudyCodes:
    try:
        return StudyCodes(**json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
