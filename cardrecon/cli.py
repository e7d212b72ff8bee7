"""Command-line interface. See `python -m cardrecon --help`; also runs via `spark-submit`."""

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.plans import daily_run, fact_layout, load, maintenance
from cardrecon.plans.refresh import refresh
from cardrecon.queries.catalog import QUERIES
from cardrecon.schemas import ARCHIVE, FACT_TABLES, REPORTS, STAR_TABLES
from cardrecon.session import build_session
from cardrecon.settings import BankRules, StatementRules
from cardrecon.sources.deliveries import FolderSource
from cardrecon.sources.folders import write_files
from cardrecon.sources.tables import read_table, read_tables
from cardrecon.storage.scratch import job_scope
from cardrecon.storage.warehouse import Warehouse
from cardrecon.streaming import statements
from cardrecon.streaming.inputs import read_statement_stream

# Exit code for a run that completed but failed to process some files.
EXIT_FILES_FAILED = 3

_BANK_AND_OVERRIDE_TABLES = ("extrato_juridica", "antecipacao_override")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    warehouse = Warehouse(spark, options.folder)
    if options.command not in ("init", "query") and not warehouse.snapshot().tables:
        raise SystemExit(
            f"there is no warehouse in {options.folder}; create it with init"
        )
    try:
        with job_scope(spark):
            options.action(warehouse, options)
    except daily_run.FailedFilesError as error:
        print(error, file=sys.stderr)
        return EXIT_FILES_FAILED
    return 0


def _init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    with warehouse.transaction() as tables:
        maintenance.create_tables(tables)
        maintenance.register_external_tables(
            tables, options.inputs or warehouse.root, *options.adopt
        )
        if options.inputs:
            maintenance.set_inputs_folder(tables, options.inputs)
        if options.buckets:
            maintenance.bucket_master(tables, options.buckets)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    report = daily_run.run(
        warehouse,
        _build_source(warehouse, options),
        *read_tables(warehouse.spark, warehouse.root, *_BANK_AND_OVERRIDE_TABLES),
        options.at,
        _statement_rules(options),
        _bank_rules(options),
        trial=options.trial,
    )
    print(json.dumps(report.save(warehouse, options.report)))
    report.raise_for_failures()


def _resume(warehouse: Warehouse, options: argparse.Namespace) -> None:
    source = _build_source(warehouse, options)
    rules = _statement_rules(options)
    report = daily_run.resume(warehouse, source, options.at, rules, archive=True)
    print(json.dumps(report.totals))
    report.raise_for_failures()


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    read_input = partial(read_table, warehouse.spark, warehouse.root)
    statements.start(
        read_statement_stream(warehouse.spark, options.drop_folder),
        warehouse,
        *(partial(read_input, name) for name in _BANK_AND_OVERRIDE_TABLES),
        rules=_statement_rules(options),
        bank_rules=_bank_rules(options),
        archive=True,
        every=options.every,
        keep_versions=options.keep_versions,
        drop_folder=options.drop_folder,
    ).awaitTermination()


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    start_time = time.monotonic()
    inputs = read_tables(warehouse.spark, warehouse.root, *_BANK_AND_OVERRIDE_TABLES)
    counts = refresh(
        warehouse, *inputs, options.at, _bank_rules(options), options.from_scratch
    )
    print(json.dumps(counts.first().asDict() | _elapsed_metric(start_time)))


def _elapsed_metric(start_time: float) -> dict[str, float]:
    return {"elapsed_seconds": round(time.monotonic() - start_time, 1)}


def _delete(warehouse: Warehouse, options: argparse.Namespace) -> None:
    file_names = _file_names_df(warehouse, options)
    with warehouse.transaction() as tables:
        deleted_files = maintenance.delete_files(
            tables, file_names, options.from_archive
        )
    print(json.dumps({"deleted": deleted_files.count()}))


def _reload(warehouse: Warehouse, options: argparse.Namespace) -> None:
    source = FolderSource(warehouse.spark, options.drop_folder)
    corrected_files = source.fetch(_file_names_df(warehouse, options))
    rules = _statement_rules(options)
    with warehouse.transaction() as tables:
        result = load.reload_files(
            tables, corrected_files, options.at, rules, archive=True
        )
    print(json.dumps({"processed": result.files_loaded}))
    if num_failed := len(set(options.names)) - result.files_loaded:
        raise daily_run.FailedFilesError(
            f"{num_failed} files were rejected or not found"
        )


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    source = _build_source(warehouse, options)
    with warehouse.transaction() as tables:
        # Clearing the ledger makes every statement pending, including those only in the archive.
        maintenance.reset_tables(tables)
        files = daily_run.work_list(tables, source).contents
        load.load_statements(
            tables, files, options.at, _statement_rules(options), archive=True
        )
    print(json.dumps(dict(maintenance.row_counts(tables).collect())))


def _gather_statements(warehouse: Warehouse, options: argparse.Namespace) -> None:
    with warehouse.transaction() as tables:
        maintenance.snapshot_source(tables, _build_source(warehouse, options))


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    with warehouse.transaction() as tables:
        maintenance.compact(tables, *options.tables)


def _list_unused_folders(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(json.dumps({"unused": warehouse.unused_folders()}))


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(
        json.dumps(
            {"exported": write_files(warehouse.read(ARCHIVE), options.target_folder)}
        )
    )


def _facts(warehouse: Warehouse, options: argparse.Namespace) -> None:
    tables = warehouse.snapshot()
    if options.month:
        facts = fact_layout.read_month_facts(tables, options.table, options.month)
    else:
        facts = fact_layout.read_file_facts(
            tables, options.table, _file_names_df(warehouse, options)
        )
    _write_or_show(facts, options)


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    rules_by_type = {
        StatementRules: _statement_rules(options),
        BankRules: _bank_rules(options),
    }
    query_kwargs = {
        name: rules_by_type[parameter.annotation]
        for name, parameter in parameters.items()
        if parameter.annotation in rules_by_type
    }
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in parameters:
            raise SystemExit(f"{options.name} has no parameter {name}")
        query_kwargs[name] = _parse_value(raw_value, parameters[name].annotation)
    _write_or_show(query(warehouse.spark, options.folder, **query_kwargs), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.format(options.format).option("header", True).save(options.output)
    else:
        df.show(options.rows, truncate=False)


def _parse_value(text: str, target_type: Any) -> Any:
    if target_type in (date, datetime):
        return target_type.fromisoformat(text)
    return text if target_type in (str, str | None) else json.loads(text)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_source(warehouse: Warehouse, options: argparse.Namespace) -> FolderSource:
    return FolderSource(warehouse.spark, options.drop_folder, options.archive_folder)


def _file_names_df(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return warehouse.spark.range(1).select(
        F.explode(F.lit(options.names)).alias("file_name")
    )


def _statement_rules(options: argparse.Namespace) -> StatementRules:
    return StatementRules(options.layout_version, options.recipient)


def _bank_rules(options: argparse.Namespace) -> BankRules:
    return BankRules(
        options.credit_keyword, options.excluded_keyword, options.tolerance
    )


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "folder", help="root of the warehouse; for a query, any data folder"
    )
    common_args.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time of the run",
    )
    common_args.add_argument("--layout-version", default=StatementRules.layout_version)
    common_args.add_argument("--recipient", default=StatementRules.recipient)
    common_args.add_argument("--credit-keyword", default=BankRules.credit_keyword)
    common_args.add_argument("--excluded-keyword", default=BankRules.excluded_keyword)
    common_args.add_argument("--tolerance", type=Decimal, default=BankRules.tolerance)

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "drop_folder", help="where the acquirer's statements arrive"
    )
    source_args.add_argument(
        "--archive-folder", help="statements that were archived as plain files"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", help="new folder for the whole result")
    output_args.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "csv"]
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="cardrecon")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, action, help_text, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, parents=[common_args, *parents]
        )
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_command("init", _init, "create the tables that are absent")
    subparser.add_argument(
        "--inputs", help="data folder with the tables that other systems supply"
    )
    subparser.add_argument(
        "--adopt", nargs="*", default=[], choices=STAR_TABLES, metavar="TABLE"
    )
    subparser.add_argument(
        "--buckets", type=int, help="keep a large master in so many buckets"
    )
    subparser = add_command(
        "run",
        _run,
        "load waiting statements and refresh the reconciliation",
        source_args,
    )
    subparser.add_argument(
        "--trial", action="store_true", help="do not archive the loaded files"
    )
    subparser.add_argument(
        "--report", help="another new folder for the CSV of what became of each file"
    )
    add_command(
        "resume",
        _resume,
        "remove unrecorded facts, then load waiting statements",
        source_args,
    )
    subparser = add_command("watch", _watch, "load statements as a stream", source_args)
    subparser.add_argument(
        "--every", help='such as "10 minutes"; without it, end when up to date'
    )
    subparser.add_argument(
        "--keep-versions",
        type=int,
        help="free what this job wrote and so many versions do without",
    )
    subparser = add_command("refresh", _refresh, "refresh the reconciliation")
    subparser.add_argument(
        "--from-scratch", action="store_true", help="forget earlier refreshes"
    )
    subparser = add_command("delete", _delete, "withdraw files")
    subparser.add_argument("names", nargs="+")
    subparser.add_argument(
        "--from-archive", action="store_true", help="so that no run reloads them"
    )
    subparser = add_command(
        "reload", _reload, "replace loaded files by corrected copies"
    )
    subparser.add_argument("drop_folder", help="where the corrected copies lie")
    subparser.add_argument("names", nargs="+")
    add_command(
        "rebuild",
        _rebuild,
        "empty the star schema and load all statements",
        source_args,
    )
    add_command(
        "gather",
        _gather_statements,
        "copy the folders into tables that queries can read",
        source_args,
    )
    subparser = add_command("compact", _compact, "merge the small files of tables")
    subparser.add_argument("tables", nargs="+")
    add_command(
        "unused",
        _list_unused_folders,
        "name the warehouse's folders that no job reads any more",
    )
    subparser = add_command(
        "export", _export, "write the archived statements as plain files"
    )
    subparser.add_argument("target_folder", help="a folder that does not exist yet")
    subparser = add_command(
        "facts", _facts, "look up the facts of a month or of some files", output_args
    )
    subparser.add_argument("--table", default=REPORTS, choices=FACT_TABLES)
    filter_group = subparser.add_mutually_exclusive_group(required=True)
    filter_group.add_argument("--month", type=_parse_month, help="such as 2025-03")
    filter_group.add_argument("--files", nargs="+", dest="names", metavar="NAME")

    subparsers.add_parser("list", help="name the queries")
    subparser = add_command("query", _query, "run a query", output_args)
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    return parser
