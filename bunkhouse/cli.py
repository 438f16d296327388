"""Command-line interface: ``python -m bunkhouse COMMAND``."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame

from bunkhouse.catalog import JOBS, STREAMS, summary
from bunkhouse.model.store import STORE
from bunkhouse.model.warehouse import WAREHOUSE
from bunkhouse.plans.batch import BatchRejectedError
from bunkhouse.plans.site import Site, StageFailed
from bunkhouse.plans.steps import TABLE_BUILDERS, build_step
from bunkhouse.plans.store_load import load_log, refusal_log
from bunkhouse.reports.metastore import publish_to_metastore
from bunkhouse.reports.warehouse import publish_views
from bunkhouse.session import build_session
from bunkhouse.sources.database import Database, import_tables
from bunkhouse.sources.releases import Area
from bunkhouse.sources.tables import open_tables
from bunkhouse.streaming.inbox import Stream

log = logging.getLogger("bunkhouse")

# JDBC credentials come from environment variables because command-line arguments are visible to other users.
CREDENTIAL_ENV_VARS = {"user": "BUNKHOUSE_DB_USER", "password": "BUNKHOUSE_DB_PASSWORD"}

# Parsers for job parameter values, keyed by the type of the parameter's default.
PARAMETER_TYPES = {
    date: date.fromisoformat,
    int: int,
    float: float,
    tuple: lambda text: tuple(text.split(",")),
}


def _open_site(args: argparse.Namespace) -> Site:
    return Site(build_session(args.master), args.site)


def _set_up(args: argparse.Namespace) -> None:
    _open_site(args).set_up(args.feeds, args.date)


def _load(args: argparse.Namespace) -> None:
    _open_site(args).run_inbox(args.inbox, args.refresh)


def _init_from_tables(args: argparse.Namespace) -> None:
    site = _open_site(args)
    site.start_from(open_tables(site.spark, args.data))


def _import(args: argparse.Namespace) -> None:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    import_tables(Database(args.url, credentials), args.tables, _open_site(args).store)


def _refresh(args: argparse.Namespace) -> None:
    _open_site(args).refresh(args.date)


def _build(args: argparse.Namespace) -> None:
    build_step(build_session(args.master), args.site, args.table, args.date)


def _publish(args: argparse.Namespace) -> None:
    publish_to_metastore(_open_site(args).warehouse, args.database)


def _list_unused(args: argparse.Namespace) -> None:
    site = _open_site(args)
    # Also check the root directory, which is where a streaming job stores its releases.
    for area in (site.store, site.warehouse, Area(site.spark, args.site)):
        for folder in area.unused_folders(args.keep):
            print(folder)


def _history(args: argparse.Namespace) -> DataFrame:
    site = _open_site(args)
    return (refusal_log if args.refusals else load_log)(site.spark, site.loads())


def _sql(args: argparse.Namespace) -> DataFrame:
    tables = _open_site(args).tables()
    for spec in (*STORE, *WAREHOUSE):
        tables.read(spec).createOrReplaceTempView(spec.name)
    publish_views(tables)
    return tables.spark.sql(args.statement)


def _run(args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    defaults = {
        parameter.name: parameter.default
        for parameter in list(signature(job).parameters.values())[2:]
    }
    job_kwargs = {"as_of": date.today()} if "as_of" in defaults else {}
    defaults |= job_kwargs
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise SystemExit(
                f"{args.job} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}"
            )
        job_kwargs[name] = PARAMETER_TYPES.get(type(defaults[name]), str)(raw_value)
    return job(build_session(args.master), args.data, **job_kwargs)


def _stream(args: argparse.Namespace) -> None:
    job = STREAMS[args.job]
    spark = build_session(args.master)
    job_args = [Stream(spark, args.inbox, args.folder, args.interval)]
    if "store" in signature(job).parameters:
        if not args.store:
            raise SystemExit(f"{args.job} looks up codes; name the store with --store")
        job_args.append(open_tables(spark, args.store))
    job(*job_args).awaitTermination()


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in (STREAMS if args.streams else JOBS).items():
        print(f"{name}: {summary(job)}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bunkhouse", description="Load, refresh and query student housing data."
    )
    parser.add_argument(
        "--master",
        help="Spark master, if spark-submit or the Spark defaults do not name one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    site_opts, date_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    site_opts.add_argument(
        "--site", required=True, help="folder of the store and the warehouse"
    )
    date_opts.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="run date (default: today)",
    )
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--show", type=int, default=50, help="rows to print if there is no --output"
    )

    def add_command(
        name: str, action, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "setup", _set_up, "load a folder of CSV feeds and refresh", site_opts, date_opts
    ).add_argument("feeds")
    load_cmd = add_command(
        "load", _load, "load and refresh for each waiting delivery", site_opts
    )
    load_cmd.add_argument("inbox")
    load_cmd.add_argument(
        "--no-refresh",
        dest="refresh",
        action="store_false",
        help="leave that to the build steps",
    )
    add_command(
        "adopt",
        _init_from_tables,
        "start a site from a folder of Parquet tables",
        site_opts,
    ).add_argument("data")
    import_cmd = add_command(
        "import", _import, "copy store tables from a JDBC database", site_opts
    )
    import_cmd.add_argument("url")
    import_cmd.add_argument(
        "--tables", nargs="+", default=[spec.name for spec in STORE]
    )
    add_command(
        "refresh",
        _refresh,
        "refresh the warehouse from the store",
        site_opts,
        date_opts,
    )
    add_command(
        "build", _build, "build one warehouse table", site_opts, date_opts
    ).add_argument("table", choices=TABLE_BUILDERS)
    add_command(
        "publish",
        _publish,
        "create metastore views that follow every refresh",
        site_opts,
    ).add_argument("database")
    unused_cmd = add_command(
        "unused",
        _list_unused,
        "list what no recent release of a site or stream needs",
        site_opts,
    )
    unused_cmd.add_argument(
        "--keep", type=int, default=5, help="number of releases that must stay readable"
    )
    history_cmd = add_command(
        "history", _history, "show what each load changed", site_opts, output_opts
    )
    history_cmd.add_argument(
        "--refusals", action="store_true", help="show why loads were refused instead"
    )
    add_command(
        "sql", _sql, "query the published tables and views", site_opts, output_opts
    ).add_argument("statement")
    run_cmd = add_command(
        "run", _run, "run one job on a site or a folder of Parquet tables", output_opts
    )
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument("data")
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    stream_cmd = add_command(
        "stream",
        _stream,
        "keep tables current from the Parquet feed files that arrive in an inbox",
    )
    stream_cmd.add_argument("job", choices=STREAMS, metavar="job")
    stream_cmd.add_argument("inbox")
    stream_cmd.add_argument(
        "folder", help="where the job keeps its tables and its progress"
    )
    stream_cmd.add_argument(
        "--store", help="the site or folder of tables in which codes are looked up"
    )
    stream_cmd.add_argument(
        "--interval", help="look for files this often, as in '1 minute' (default: once)"
    )
    jobs_cmd = add_command("jobs", _list_jobs, "list the jobs")
    jobs_cmd.add_argument(
        "--streams", action="store_true", help="list the streaming jobs instead"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a stage failed or a batch was rejected, otherwise 0."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = args.action(args)
    except (StageFailed, BatchRejectedError) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
