"""Command-line interface: `python -m barwright <command>`."""

import argparse
import time
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.operators.admission import IS_LOADED, validate_files
from barwright.operators.audit import as_log_lines, audit_records
from barwright.operators.naming import default_listings
from barwright.plans.bronze import compact_bronze, import_history
from barwright.plans.gold import refresh_gold
from barwright.plans.ingest import Load, ingest_landing
from barwright.plans.rollback import roll_back_loads
from barwright.plans.silver import refresh_silver
from barwright.plans.sync import sync_database
from barwright.plans.warehouse import (
    AUDIT,
    BRONZE_BARS,
    COMMITTED_FILES,
    DAILY_BARS,
    SILVER_BARS,
    Layout,
    Warehouse,
    describe_catalog,
    set_up_warehouse,
)
from barwright.queries.registry import QUERIES
from barwright.schemas import LOAD_KEY
from barwright.session import get_session
from barwright.sources.database import BarDatabase
from barwright.sources.datasets import read_table
from barwright.sources.export import export_contract_files
from barwright.sources.gold_database import GOLD_TABLE, GoldDatabase
from barwright.sources.jdbc import CONNECTIONS
from barwright.sources.landing import read_delivery
from barwright.streaming.landing import watch_landing
from barwright.streaming.monitor import monitor_log
from barwright.streaming.sink import POLL_SECONDS

_ARGUMENTS = {
    "warehouse": {"help": "the folder that holds the three layers"},
    "landing": {"help": "the folder in which contract files arrive"},
    "archive": {"help": "the folder to which loaded files move"},
    "data": {"help": "a folder of <table>.parquet"},
    "target": {"help": "a folder that does not exist yet"},
    "text_log": {"help": "the folder to which a load writes its log lines"},
    "url": {"help": "the JDBC address of the database"},
    "loads": {"help": "a SQL condition on source_file and loaded_at"},
    "statement": {"help": "Spark SQL over the bronze, silver and gold schemas"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--listings": {
        "help": "a Parquet table of root and month_code (default: ES and NQ quarterly)"
    },
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "repeat, for new and changed files",
    },
    "--poll": {"type": float, "metavar": "SECONDS", "default": POLL_SECONDS},
    "--table": {"default": "bars", "help": "the table's name (default: %(default)s)"},
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "default: %(default)s",
    },
    "--log": {
        "help": "the warehouse that keeps the audit records (default: <archive>.log)"
    },
    "--text-log": {
        "metavar": "FOLDER",
        "help": "also append the log lines to this folder",
    },
    "--gold-table": {
        "default": GOLD_TABLE,
        "help": "the table's name (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "work off what has arrived, and end"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--parts": {
        "type": int,
        "nargs": 2,
        "metavar": ("DAYS", "BUCKETS"),
        "help": "silver's layout",
    },
}


def _open(
    spark: SparkSession, args: Namespace, layout: Layout | None = None
) -> Warehouse:
    """Open the warehouse. Jobs refresh its catalog views only if a catalog prefix is given."""
    if args.catalog_prefix is None:
        return Warehouse(spark, args.warehouse, layout=layout)
    return set_up_warehouse(spark, args.warehouse, args.catalog_prefix, layout)


def _load_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.listings) if args.listings else default_listings(spark)
    )


def _print_lines(lines_df: DataFrame) -> None:
    for (line,) in lines_df.toLocalIterator():
        print(line, flush=True)


def _print_audit_log(load: Load) -> None:
    _print_lines(as_log_lines(load.audit))


def _print_outcomes(validation_df: DataFrame) -> None:
    reason = f"if({IS_LOADED}, NULL, nvl(detail, message))"
    line = f"concat_ws(' ', status, concat_ws('/', nullif(folder, ''), file_name), {reason})"
    _print_lines(audit_records(validation_df).selectExpr(line))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _setup(spark: SparkSession, args: Namespace) -> None:
    """create the layers and the bronze table where missing"""
    warehouse = set_up_warehouse(spark, args.warehouse, args.catalog_prefix or "")
    describe_catalog(warehouse).show(truncate=False)


def _import(spark: SparkSession, args: Namespace) -> None:
    """take over the bronze_bars and load_commits tables of a data folder"""
    history = (
        read_table(spark, args.data, name) for name in ("bronze_bars", "load_commits")
    )
    import_history(_open(spark, args), *history)


def _check(spark: SparkSession, args: Namespace) -> None:
    """tell which files a load would accept, without changing anything"""
    _print_outcomes(
        validate_files(*read_delivery(spark, args.landing), _load_listings(spark, args))
    )


def _get_database(spark: SparkSession, args: Namespace) -> BarDatabase:
    return BarDatabase(spark, args.url, args.table, args.connections)


def _build_load_kwargs(spark: SparkSession, args: Namespace) -> dict:
    """Build the load kwargs, targeting the database if the command takes a URL, else bronze."""
    database = None
    if "url" in args:
        database = _get_database(spark, args)
        args.warehouse = args.log or f"{args.archive.rstrip('/')}.log"
    return {
        "warehouse": _open(spark, args),
        "landing_dir": args.landing,
        "archive_dir": args.archive,
        "listings": _load_listings(spark, args),
        "database": database,
        "log_dir": args.text_log,
    }


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """load, audit and archive the waiting files, and print one log line for each"""
    kwargs = _build_load_kwargs(spark, args)
    _print_audit_log(ingest_landing(**kwargs))
    while args.every:
        time.sleep(args.every)
        _print_audit_log(ingest_landing(**kwargs, retry_rejected=False))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """load, audit and archive files as they arrive, and print one log line for each"""
    kwargs = _build_load_kwargs(spark, args)
    poll_seconds = None if args.once else args.poll
    watch_landing(
        **kwargs, poll_seconds=poll_seconds, on_load=_print_audit_log
    ).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """follow a text log, and keep each name's outcomes and the rejection alerts current"""
    running = monitor_log(
        _open(spark, args), args.text_log, None if args.once else args.poll
    )
    while running:
        running = [query for query in running if not query.awaitTermination(1)]


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """like ingest, with the bars going into a relational database"""
    _ingest(spark, args)


def _watch_database(spark: SparkSession, args: Namespace) -> None:
    """like watch, with the bars going into a relational database"""
    _watch(spark, args)


def _sync_database(spark: SparkSession, args: Namespace) -> None:
    """copy the new loads of a relational bar table into bronze.database_bars"""
    sync_database(_open(spark, args), _get_database(spark, args))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """make a relational table equal to the gold daily bars, changing only the days that differ"""
    gold = _open(spark, args).gold.snapshot()
    if DAILY_BARS.name not in gold.folders:
        raise SystemExit(f"{args.warehouse} has no daily bars yet: run refresh first")
    database = GoldDatabase(spark, args.url, args.gold_table, args.connections)
    counts = database.publish(gold.read(DAILY_BARS))
    print(", ".join(f"{count} {change}" for change, count in counts.items()))


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """withdraw loads from bronze, repair silver and gold, and show the days that changed"""
    warehouse = _open(spark, args)
    loads_df = (
        warehouse.bronze.read(BRONZE_BARS)
        .select(*LOAD_KEY)
        .distinct()
        .filter(args.loads)
    )
    _write_or_show(
        roll_back_loads(warehouse, loads_df).filter("n_restored + n_deleted > 0"), args
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """carry new bronze rows through to the silver bars and the gold daily bars"""
    warehouse = _open(spark, args, Layout(*args.parts) if args.parts else None)
    refresh_silver(warehouse)
    refresh_gold(warehouse)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """rewrite the bronze tables into few files laid out by contract"""
    warehouse = _open(spark, args)
    for table in (BRONZE_BARS, AUDIT, COMMITTED_FILES):
        compact_bronze(warehouse, table)


def _export(spark: SparkSession, args: Namespace) -> None:
    """write the silver bars as one text file per contract"""
    export_contract_files(_open(spark, args).silver.read(SILVER_BARS), args.target)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run a statement over the warehouse"""
    set_up_warehouse(spark, args.warehouse, args.catalog_prefix or "")
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """run a named report over a data folder"""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


_LOAD_ARGS = ["landing", "archive", "--listings", "--text-log"]
_DATABASE_LOAD_ARGS = ["url", *_LOAD_ARGS, "--table", "--connections", "--log"]

_COMMANDS = {
    "setup": (_setup, ["warehouse"]),
    "import": (_import, ["warehouse", "data"]),
    "check": (_check, ["landing", "--listings"]),
    "ingest": (_ingest, ["warehouse", *_LOAD_ARGS, "--every"]),
    "watch": (_watch, ["warehouse", *_LOAD_ARGS, "--poll", "--once"]),
    "monitor": (_monitor, ["warehouse", "text_log", "--poll", "--once"]),
    "load-database": (_load_database, [*_DATABASE_LOAD_ARGS, "--every"]),
    "watch-database": (_watch_database, [*_DATABASE_LOAD_ARGS, "--poll", "--once"]),
    "sync-database": (_sync_database, ["url", "warehouse", "--table", "--connections"]),
    "publish": (_publish, ["warehouse", "url", "--gold-table", "--connections"]),
    "roll-back": (_roll_back, ["warehouse", "loads", "--output"]),
    "refresh": (_refresh, ["warehouse", "--parts"]),
    "compact": (_compact, ["warehouse"]),
    "export": (_export, ["warehouse", "target"]),
    "sql": (_sql, ["warehouse", "statement", "--output"]),
    "query": (_query, ["name", "data", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "barwright", description="Load and analyse futures bars."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit)"
    )
    parser.add_argument(
        "--catalog-prefix", help="keep catalog views current under this prefix"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    args.run(get_session(args.master, {"spark.log.level": args.log_level}), args)
