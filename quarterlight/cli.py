"""Command-line interface with one subcommand per job, all operating on a single store."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.errors import JobError, MissingInputError
from quarterlight.market import EXCHANGES, PERIOD_TYPES
from quarterlight.plans import end_to_end
from quarterlight.plans.acquire.download import download
from quarterlight.plans.acquire.saving import DOWNLOADS, downloads_as_sheets
from quarterlight.plans.acquire.transcript_files import write_transcript_files
from quarterlight.plans.audit.suite import AUDITS, run_audits
from quarterlight.plans.core.build import build_core
from quarterlight.plans.core.measures import MeasureMap, read_measure_map
from quarterlight.plans.core.reports import summarize_core
from quarterlight.plans.core.views import StoredCore
from quarterlight.plans.dataset.build import DATASET_CSV, export_dataset
from quarterlight.plans.dataset.settings import DatasetSettings
from quarterlight.plans.load import importer
from quarterlight.plans.model import training
from quarterlight.plans.model.lines import read_lines
from quarterlight.plans.model.scoring import SCORES_TABLE, score_lines
from quarterlight.plans.model.settings import ModelSettings
from quarterlight.session import build_session
from quarterlight.sources import files
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.store import Store
from quarterlight.sources.tree import list_files
from quarterlight.sources.vendor import RecordLimits, Vendor
from quarterlight.sources.workbooks import read_workbooks
from quarterlight.streaming.downloads import maintain_health
from quarterlight.streaming.prices import (
    maintain_forward_returns,
    maintain_latest_prices,
)
from quarterlight.streaming.reports import maintain_reports
from quarterlight.streaming.sheets import maintain_raw_tables, watch_drop_folder

API_KEY_VARIABLE = "QUARTERLIGHT_API_KEY"

Settings = TypeVar("Settings")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a ``JobError`` such as a missing input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quarterlight").setLevel(logging.INFO)
    try:
        args.command(
            Store(
                spark or build_session(),
                args.store,
                output=getattr(args, "output", None),
            ),
            args,
        )
    except JobError as error:
        print(f"quarterlight: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_init(store: Store, args: argparse.Namespace) -> None:
    """Create the raw tables and set the measure map."""
    if args.adopt:
        store.adopt(TableFolder(store.spark, args.adopt), importer.RAW_STORE_TABLES)
    importer.create_raw_tables(store)
    if args.measure_map:
        store.put("measure_map", read_measure_map(store.spark, args.measure_map))


def _cmd_download(store: Store, args: argparse.Namespace) -> None:
    """Download prices, profiles and statements of all stocks that are not saved yet."""
    limits = RecordLimits(args.max_bars, args.max_statements)
    vendor = Vendor(
        args.base_url, os.environ.get(API_KEY_VARIABLE, ""), args.workers, limits=limits
    )
    saved_files = (
        list_files(store.spark, args.drop_folder) if args.drop_folder else None
    )
    download(vendor, store, args.exchanges, saved_files, args.transcripts)
    _show(store["api_response"].groupBy("status_code").count().orderBy("status_code"))
    if truncated_count := store[DOWNLOADS].filter("is_cut").count():
        print(
            f"{truncated_count} answers fill their record limit and may lack older records; see is_cut in the table {DOWNLOADS}"
        )
    if args.transcripts and args.drop_folder:
        print(
            f"{write_transcript_files(store['transcript_response'], args.drop_folder).count()} transcript files"
        )


def _cmd_load(store: Store, args: argparse.Namespace) -> None:
    """Import sheets into the raw tables as one audited batch."""
    if args.workbooks:
        sheets = read_workbooks(store.spark, args.workbooks)
    elif args.tables:
        sheets = TableFolder(store.spark, args.tables).spread("sheet_file")
    else:
        sheets = downloads_as_sheets(store[DOWNLOADS])
    source = args.workbooks or args.tables or store.root
    batch = importer.import_sheets(
        sheets, store, source, _settings_from_args(importer.ImportOptions, args)
    )
    agg_exprs = [F.count("*").alias("files"), F.sum("row_count").alias("sheet_rows")]
    _show(batch.files.groupBy("outcome").agg(*agg_exprs).orderBy("outcome"))
    if batch.status == "failed":
        raise JobError(f"the batch failed at {batch.notes}")


def _cmd_core(store: Store, args: argparse.Namespace) -> None:
    """Build the 15 core tables from the raw tables."""
    build_core(store, store, run=args.run)
    _show(summarize_core(store).orderBy("table_name"))


def _cmd_dataset(store: Store, args: argparse.Namespace) -> None:
    """Build the dataset from the core tables and export it as CSV."""
    row_count = export_dataset(
        StoredCore(store), store, _settings_from_args(DatasetSettings, args)
    )
    print(f"{row_count} rows written to {_resolve_report_path(store, DATASET_CSV)}")


def _cmd_update(store: Store, args: argparse.Namespace) -> None:
    """Incrementally refresh the core tables and dataset, recomputing only instruments affected by imports."""
    end_to_end.refresh_downstream_tables(
        store, _settings_from_args(DatasetSettings, args)
    )
    print(f"the current dataset is {_resolve_report_path(store, DATASET_CSV)}")


def _cmd_train(store: Store, args: argparse.Namespace) -> None:
    """Train, evaluate and save the ensemble, and write its reports."""
    dataset_path = args.dataset or store.location(DATASET_CSV)
    training.train_and_report(
        dataset_path, store, _settings_from_args(ModelSettings, args), keep_model=True
    ).require_trained()
    print(
        files.read_text(
            store.spark,
            f"{store.location(training.TRAINING_REPORT)}/{training.REPORT_FILE}",
        )
    )
    print(
        f"the predictions are in {_resolve_report_path(store, training.PREDICTIONS_CSV)}"
    )


def _cmd_score(store: Store, args: argparse.Namespace) -> None:
    """Score the rows of a dataset file with the saved ensemble."""
    dataset_df = read_lines(store.spark, args.dataset or store.location(DATASET_CSV))
    if not (ensemble := training.load_latest_ensemble(store)):
        raise MissingInputError(
            f"the latest training in {store.root} has saved no model"
        )
    scores_df = store.put(
        SCORES_TABLE,
        score_lines(dataset_df.filter(F.col("report_date") > args.after), ensemble),
    )
    print(f"{scores_df.count()} rows written to the table {SCORES_TABLE}")


def _cmd_run(store: Store, args: argparse.Namespace) -> None:
    """Run the pipeline end to end: build the core tables, dataset and test predictions from the raw tables."""
    end_to_end.run_stages(
        store,
        store,
        args.run,
        _settings_from_args(DatasetSettings, args),
        _settings_from_args(ModelSettings, args),
    )
    print(
        f"the predictions are in {_resolve_report_path(store, training.PREDICTIONS_CSV)}"
    )


def _cmd_picks(store: Store, args: argparse.Namespace) -> None:
    """Run the pipeline and use its model to pick stocks from the reports of a year whose returns aren't known yet."""
    settings = _settings_from_args(DatasetSettings, args), _settings_from_args(
        ModelSettings, args
    )
    picks_df = end_to_end.pick_stocks(
        store, store, args.run, args.year, *settings
    ).filter("is_pick")
    print(
        f"{picks_df.count()} picks are in {_resolve_report_path(store, end_to_end.CURRENT_PICKS_CSV)}"
    )


def _cmd_audit(store: Store, args: argparse.Namespace) -> None:
    """Audit the raw tables and store each result as a table."""
    for table in run_audits(store, store, args.only):
        print(f"{table}: {store[table].count()} rows")


def _cmd_stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in a folder."""
    source = TableFolder(store.spark, args.input)

    def read_stream(table: str) -> DataFrame:
        return source.stream(table, args.files_per_batch)

    match args.what:
        case "workbooks":
            query = watch_drop_folder(args.input, store, args.every)
        case "sheets":
            query = maintain_raw_tables(
                read_stream("sheet_file"), store, args.input, args.every
            )
        case "prices":
            query = maintain_latest_prices(
                read_stream("raw_price_daily"), store, args.every
            )
        case "reports":
            measures = MeasureMap.from_table(store["measure_map"])
            query = maintain_reports(
                read_stream("raw_statement"), measures, store, args.every
            )
        case "labels":
            inputs = read_stream("raw_statement"), read_stream("raw_price_daily")
            query = maintain_forward_returns(*inputs, store, every=args.every)
        case _:
            query = maintain_health(read_stream("api_response"), store, args.every)
    query.awaitTermination()


def _cmd_peek(store: Store, args: argparse.Namespace) -> None:
    """Print some rows of a stored table."""
    _show(store[args.table], args.rows)


def _resolve_report_path(store: Store, export_name: str) -> str:
    """Return a report's path in the output folder, or in the store if it was written before that folder was set."""
    exists_in_output = store.output and files.exists(
        store.spark, f"{store.output}/{export_name}"
    )
    return (
        f"{store.output}/{export_name}"
        if exists_in_output
        else store.location(export_name)
    )


def _show(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=60)


def _settings_from_args(
    settings_cls: type[Settings], args: argparse.Namespace
) -> Settings:
    """Build a settings dataclass from the CLI options matching its field names. Unset fields keep their defaults."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(settings_cls)
    }
    return settings_cls(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _add_dataset_options(parser: argparse.ArgumentParser) -> None:
    add_option = parser.add_argument_group("dataset").add_argument
    add_option("--period-type", choices=PERIOD_TYPES)
    add_option("--exchanges", nargs="+", metavar="CODE")
    add_option(
        "--history-start",
        type=date.fromisoformat,
        metavar="DATE",
        help="the earliest report that counts",
    )
    add_option(
        "--first-report-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="the earliest report to export",
    )
    add_option(
        "--entry-lag-days", type=int, metavar="N", help="days until a report is public"
    )
    add_option(
        "--horizon", type=int, metavar="N", help="priced days from entry to exit"
    )
    add_option("--min-market-cap", type=float, metavar="AMOUNT")
    add_option("--min-entry-price", type=float, metavar="PRICE")
    add_option(
        "--max-instruments",
        type=int,
        metavar="N",
        help="a trial run on the first instruments by ticker",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    add_option = parser.add_argument_group("model").add_argument
    for flag in ["--train-start", "--train-end", "--test-start", "--test-end"]:
        add_option(flag, type=date.fromisoformat, metavar="DATE")
    add_option(
        "--tail-fraction",
        type=float,
        metavar="SHARE",
        help="the share of each quarter in either class",
    )
    add_option(
        "--min-split-rows",
        type=int,
        metavar="N",
        help="refuse to train on fewer train or test rows",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterlight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Store, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.add_argument(
            "--store",
            required=True,
            metavar="FOLDER",
            help="where all tables and exports are kept",
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    add_option = add_command("init", _cmd_init).add_argument
    add_option(
        "--measure-map",
        metavar="FILE",
        help="CSV or Parquet: statement_type, payload_key, measure, priority",
    )
    add_option(
        "--adopt",
        metavar="FOLDER",
        help="start from the raw and audit tables in this folder",
    )

    add_option = add_command("download", _cmd_download).add_argument
    add_option(
        "--base-url",
        required=True,
        metavar="URL",
        help=f"the vendor's service; the key is in ${API_KEY_VARIABLE}",
    )
    add_option("--exchanges", nargs="+", default=EXCHANGES, metavar="CODE")
    add_option(
        "--workers",
        type=int,
        default=Vendor.workers,
        metavar="N",
        help="requests at once",
    )
    add_option(
        "--drop-folder",
        metavar="FOLDER",
        help="skip the tickers with a file here, and put transcripts here",
    )
    add_option(
        "--max-bars",
        type=int,
        default=RecordLimits.prices,
        metavar="N",
        help="per price request",
    )
    add_option(
        "--max-statements",
        type=int,
        default=RecordLimits.statements,
        metavar="N",
        help="per statement request",
    )
    add_option(
        "--transcripts", action="store_true", help="also download earnings calls"
    )

    load = add_command("load", _cmd_load)
    add_source = load.add_mutually_exclusive_group(required=True).add_argument
    add_option = load.add_argument
    add_source("--workbooks", metavar="FOLDER", help="a drop folder of XLSX files")
    add_source("--tables", metavar="FOLDER", help="a folder with the table sheet_file")
    add_source(
        "--downloads", action="store_true", help="what the download command has saved"
    )
    add_option("--batch-name", metavar="NAME")
    add_option(
        "--reload",
        type=importer.ReloadMode,
        metavar="{replace,skip,append}",
        help="for paths loaded before",
    )
    add_option(
        "--stop-at-bad-sheet",
        action="store_true",
        help="fail the batch there instead of setting it aside",
    )
    add_option(
        "--file-limit",
        type=int,
        metavar="N",
        help="a trial run on the first files in path order",
    )
    add_option("--files-per-commit", type=int, metavar="N")
    add_option(
        "--bytes-per-commit",
        type=int,
        metavar="N",
        help="about the most input that a stop loses",
    )

    add_command("core", _cmd_core).add_argument(
        "--run", metavar="NAME", help="give the same name again to resume"
    )
    dataset = add_command("dataset", _cmd_dataset)
    update = add_command("update", _cmd_update)

    train = add_command("train", _cmd_train)
    train.add_argument(
        "--dataset",
        metavar="FILE",
        help="CSV or Parquet; by default the store's export",
    )

    add_option = add_command("score", _cmd_score).add_argument
    add_option(
        "--dataset",
        metavar="FILE",
        help="CSV or Parquet; by default the store's export",
    )
    add_option(
        "--after",
        type=date.fromisoformat,
        default=ModelSettings.test_end,
        metavar="DATE",
        help="of the report",
    )

    run = add_command("run", _cmd_run)
    picks = add_command("picks", _cmd_picks)
    picks.add_argument(
        "--year", required=True, type=int, help="in which the shares are bought"
    )
    for subparser in (run, picks):
        subparser.add_argument(
            "--run",
            required=True,
            metavar="NAME",
            help="give the same name again to resume",
        )
    for subparser in (dataset, update, train, run, picks):
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="also deliver the reports here, under fixed names",
        )
    for subparser in (dataset, update, run, picks):
        _add_dataset_options(subparser)
    for subparser in (train, run, picks):
        _add_model_options(subparser)

    add_command("audit", _cmd_audit).add_argument(
        "--only", nargs="+", choices=AUDITS, default=list(AUDITS)
    )

    add_option = add_command("stream", _cmd_stream).add_argument
    add_option(
        "what", choices=["workbooks", "sheets", "prices", "reports", "labels", "health"]
    )
    add_option(
        "--input",
        required=True,
        metavar="FOLDER",
        help="a drop folder, or a folder of input tables",
    )
    add_option(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, stop when caught up",
    )
    add_option("--files-per-batch", type=int, metavar="N")

    add_option = add_command("show", _cmd_peek).add_argument
    add_option("table")
    add_option("--rows", type=int, default=20, metavar="N")
    return parser
