"""Reconcile a folder of invoice, payment and note files, and write the report as JSON.

With --check, only account for the folder's files and records. With --replay, read again what an
earlier run set aside for its dates. With --job, run a table job on a folder of Parquet tables.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from remitweave.operators.receipts import COUNT_COLUMNS
from remitweave.operators.rewriting import DEFAULT_LIMITS, CallLimits
from remitweave.plans.catalogue import jobs
from remitweave.plans.ingestion import check_delivery
from remitweave.plans.reconciliation import reconcile_uploads, replay_quarantine
from remitweave.rewriters import API_KEY_ENV_VAR, NAME_SETTING, URL_SETTING, HostedModel
from remitweave.rules import DEFAULT_RULES, STATUSES, Rules
from remitweave.session import build_session
from remitweave.sources.feeds import MissingColumnsError
from remitweave.sources.folder import SourceFolder
from remitweave.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected mode and print a summary of the output."""
    parser = _build_parser()
    options = parser.parse_intermixed_args(argv)
    if options.replay and (options.input or not options.date_format):
        parser.error(
            "--replay takes the output folder of an earlier run and a --date-format"
        )
    if not (options.replay or options.input):
        parser.error("an input folder and an output folder are required")
    if bool(options.model_url) != bool(options.model):
        parser.error("--model-url and --model go together")
    for name in ("id_digits", "batch_size", "parallel_calls", "call_timeout"):
        if (value := getattr(options, name)) is not None and value < 1:
            parser.error(f"--{name.replace('_', '-')} must be at least 1")

    model_conf = (
        {URL_SETTING: options.model_url, NAME_SETTING: options.model}
        if options.model
        else {}
    )
    handlers = {"job": _run_table_job, "check": _check_files, "replay": _replay_events}
    handler = next(
        (fn for name, fn in handlers.items() if getattr(options, name)),
        _reconcile_files,
    )
    try:
        result_df = handler(
            build_session(options.master, model_conf), options, Rules(options.id_digits)
        )
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        MissingColumnsError,
    ) as error:
        parser.error(str(error))
    if options.show:
        result_df.show(options.show, truncate=40)


def _reconcile_files(
    spark: SparkSession, options: argparse.Namespace, rules: Rules
) -> DataFrame:
    folder = SourceFolder(spark, options.input)
    model = HostedModel.from_settings(spark)
    parsed = folder.parse(options.date_format)
    limits = _resolve_call_limits(options)
    report_df = reconcile_uploads(parsed, options.output, rules, model, limits, folder)
    status_counts = dict(report_df.groupBy("status").count().collect())
    for status in STATUSES:
        print(f"{status:<14}{status_counts.get(status, 0):>12}")
    print(f"{sum(status_counts.values())} records are in {options.output}/report")
    quarantined_df = spark.read.parquet(f"{options.output}/quarantine/files").filter(
        "piece = 0"
    )
    for reason, count in sorted(quarantined_df.groupBy("reason").count().collect()):
        print(f"{count} set aside as {reason}")
    print(f"Anything that was set aside is in {options.output}/quarantine")
    return report_df.drop("orphan_payment_id", "explanation")


def _check_files(
    spark: SparkSession, options: argparse.Namespace, rules: Rules
) -> DataFrame:
    folder = SourceFolder(spark, options.input, needs_ledger=False)
    parsed = folder.parse(options.date_format)
    receipts_df = check_delivery(folder.catalogue, parsed, options.output, rules)
    for name, total in zip(
        COUNT_COLUMNS, receipts_df.groupBy().sum(*COUNT_COLUMNS).first()
    ):
        print(f"{name:<20}{total or 0:>12}")
    print(f"{receipts_df.count()} receipts are in {options.output}/receipts")
    return receipts_df


def _replay_events(
    spark: SparkSession, options: argparse.Namespace, rules: Rules
) -> DataFrame:
    model = HostedModel.from_settings(spark)
    limits = _resolve_call_limits(options)
    outcomes_df = replay_quarantine(
        spark, options.output, options.date_format, rules, model, limits
    )
    for outcome, count in sorted(outcomes_df.groupBy("outcome").count().collect()):
        print(f"{outcome:<14}{count:>12}")
    print(f"The updated report is in {options.output}/report")
    return outcomes_df


def _run_table_job(
    spark: SparkSession, options: argparse.Namespace, rules: Rules
) -> DataFrame:
    job = jobs()[options.job]
    model = HostedModel.from_settings(spark)
    available_kwargs = {"output_dir": options.output, "rules": rules, "rewriter": model}
    available_kwargs |= {
        "date_formats": options.date_format,
        "closing_days": options.closing_day,
    }
    parameters = inspect.signature(job).parameters
    if "limits" in parameters:
        available_kwargs["limits"] = _resolve_call_limits(
            options, parameters["limits"].default
        )
    job_kwargs = {
        name: available_kwargs[name]
        for name in parameters
        if available_kwargs.get(name)
    }
    result_df = write_table(
        job(spark, options.input, **job_kwargs), f"{options.output}/result"
    )
    print(f"{result_df.count()} rows are in {options.output}/result")
    return result_df


def _resolve_call_limits(
    options: argparse.Namespace, defaults: CallLimits = DEFAULT_LIMITS
) -> CallLimits:
    overrides = {
        "batch_size": options.batch_size,
        "timeout": options.call_timeout,
        "parallel_calls": options.parallel_calls,
    }
    return replace(
        defaults, **{name: value for name, value in overrides.items() if value}
    )


def _build_parser() -> argparse.ArgumentParser:
    job_names = sorted(jobs())
    parser = argparse.ArgumentParser(
        prog="remitweave", description=__doc__, epilog=f"jobs: {', '.join(job_names)}"
    )
    parser.add_argument(
        "input",
        nargs="?",
        help="folder with invoices*.csv, payments*.csv and notes*.json",
    )
    parser.add_argument("output", help="folder for the report and the quarantine")
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--job", choices=job_names, metavar="NAME", help="a table job; see below"
    )
    mode.add_argument(
        "--check", action="store_true", help="only write a receipt for every file"
    )
    mode.add_argument(
        "--replay",
        action="store_true",
        help="read quarantined dates again; needs no input folder",
    )
    parser.add_argument(
        "--id-digits",
        type=int,
        default=DEFAULT_RULES.id_digits,
        help="digits in an invoice id or PO number (default: %(default)s)",
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        metavar="PATTERN",
        help="a further way in which the files write dates, such as dd.MM.yyyy; may be repeated",
    )
    parser.add_argument(
        "--closing-day",
        action="append",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="a close for the job report_history; may be repeated",
    )
    parser.add_argument(
        "--show", type=int, metavar="N", help="also print N of the records"
    )
    parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    parser.add_argument("--model", help="language model that rewords the explanations")
    parser.add_argument(
        "--model-url",
        help=f"its chat-completions endpoint; the key is read from {API_KEY_ENV_VAR}",
    )
    for option, help_text in (
        ("--batch-size", "the most cases in one call to the model"),
        ("--parallel-calls", "the most calls to the model at once"),
        ("--call-timeout", "seconds after which a call has failed"),
    ):
        parser.add_argument(option, type=int, metavar="N", help=help_text)
    return parser
