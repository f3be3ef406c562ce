"""Command-line interface: ``shelfcast sync``, ``status``, ``query`` and ``list``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.redaction import Redaction
from shelfcast.plans.report import overall_exit_code, format_summary
from shelfcast.plans.sync import SyncOptions, SyncRun
from shelfcast.plans.workspace import Workspace
from shelfcast.queries import discover_queries
from shelfcast.session import build_session
from shelfcast.sinks import patch_sender
from shelfcast.sources.bulk_export import read_export_files
from shelfcast.sources.shop_files import read_config_files, read_state_files
from shelfcast.sources.tables import read_saved_states, read_table
from shelfcast.spec import ExitCode
from shelfcast.web import HttpClient, build_json_request

log = logging.getLogger("shelfcast")

WEBHOOK_ENV_VAR = "SHELFCAST_WEBHOOK_URL"
_SECRET_ENV_VARS = (WEBHOOK_ENV_VAR, patch_sender.TOKEN_ENV_VAR)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Messages are redacted before they are logged."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.run(arguments)
    except Exception as exc:
        _notify(
            logging.ERROR, f"{arguments.command} failed: {type(exc).__name__}: {exc}"
        )
        return ExitCode.FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        description="Validated product feeds for many shops, on Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(UTC).replace(microsecond=0)

    sync = commands.add_parser(
        "sync", help="build, guard and publish every shop's feed"
    )
    sync.set_defaults(run=_sync)
    sync.add_argument(
        "--data",
        default=".",
        help="the folder of input tables (default: the current one)",
    )
    sync.add_argument(
        "--workspace",
        required=True,
        help="the folder that keeps runs, live feeds and state",
    )
    sync.add_argument(
        "--drop",
        help="the folder that the receiver reads (default: drop/ in the workspace)",
    )
    sync.add_argument(
        "--shop-files",
        metavar="FOLDER",
        help="take settings and first states from JSON files per shop",
    )
    sync.add_argument(
        "--exports", metavar="FOLDER", help="take the variants from bulk export files"
    )
    sync.add_argument(
        "--bulk", action="store_true", help="use bulk exports instead of paged fetches"
    )
    sync.add_argument(
        "--delta",
        action="store_true",
        help="also write and send stock and title patches",
    )
    sync.add_argument(
        "--dry-run",
        action="store_true",
        help="build the files, but deliver and save nothing",
    )
    sync.add_argument(
        "--limit",
        type=_parse_positive_int,
        help="publish only so many rows per shop, and save no state",
    )
    sync.add_argument(
        "--active-only",
        action="store_true",
        help="don't count drafts and archived products as rejects",
    )
    sync.add_argument(
        "--run-at",
        type=_parse_utc_timestamp,
        default=now,
        help="names the run; repeat it to resume (default: now)",
    )

    status = commands.add_parser(
        "status", help="count each shop's live and saved items"
    )
    status.set_defaults(run=_status)
    status.add_argument("--workspace", required=True)
    status.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the result here as Parquet instead of showing it",
    )

    query = commands.add_parser("query", help="run one of the ready-made queries")
    query.set_defaults(run=_query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--run-at",
        type=_parse_utc_timestamp,
        default=now,
        help="the time of the run (default: now)",
    )
    query.add_argument(
        "--keep",
        metavar="FOLDER",
        help="keep the files and checkpoints that the query writes here",
    )
    query.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the result here as Parquet instead of showing it",
    )

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _sync(arguments: argparse.Namespace) -> ExitCode:
    options = SyncOptions(
        run_at=arguments.run_at,
        dry_run=arguments.dry_run,
        delta=arguments.delta,
        limit=arguments.limit,
        active_only=arguments.active_only,
        receiver=patch_sender.Receiver(),
        notify=True,
        redaction=_build_redaction(),
    )
    log.info(
        "starting; to resume after a stop, add --run-at %s", options.run_at.isoformat()
    )
    spark = build_session()
    run = _prepare_run(spark, arguments, options)
    report = run.execute(
        _history(spark, arguments)
        if run.workspace.state.is_empty(before=run.name)
        else None
    )
    exit_code = overall_exit_code(report)
    _notify(
        logging.WARNING if exit_code else logging.INFO,
        f"run {options.run_name}\n{format_summary(report)}",
    )
    return exit_code


def _history(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.shop_files:
        return read_state_files(spark, arguments.shop_files)
    return read_saved_states(spark, arguments.data)


def _prepare_run(
    spark: SparkSession, arguments: argparse.Namespace, options: SyncOptions
) -> SyncRun:
    workspace = Workspace(spark, arguments.workspace, arguments.drop)
    if arguments.shop_files:
        configs = read_config_files(spark, arguments.shop_files)
    else:
        configs = read_table(spark, arguments.data, "shop_configs")
    if arguments.exports:
        return SyncRun.from_export(
            workspace, configs, read_export_files(spark, arguments.exports), options
        )
    if arguments.bulk:
        return SyncRun.from_export(
            workspace,
            configs,
            read_table(spark, arguments.data, "export_lines"),
            options,
        )
    return SyncRun(
        workspace,
        configs,
        read_table(spark, arguments.data, "product_variants"),
        options,
    )


def _status(arguments: argparse.Namespace) -> ExitCode:
    workspace = Workspace(build_session(), arguments.workspace)
    return _output_result(
        workspace.status(workspace.feeds.index.read().select("shop_id", "run")),
        arguments.result,
    )


def _query(arguments: argparse.Namespace) -> ExitCode:
    query = discover_queries()[arguments.name]
    available_kwargs = {
        "output_dir": arguments.keep,
        "run_at": arguments.run_at,
        "redaction": _build_redaction(),
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    return _output_result(
        query(build_session(), arguments.data, **query_kwargs), arguments.result
    )


def _output_result(result: DataFrame, output_dir: str | None) -> ExitCode:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()
    return ExitCode.OK


def _list(_: argparse.Namespace) -> ExitCode:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    return ExitCode.OK


def _build_redaction() -> Redaction:
    return Redaction(
        [
            value
            for name, value in os.environ.items()
            if name.startswith(_SECRET_ENV_VARS)
        ]
    )


def _notify(level: int, message: str) -> None:
    """Redact and log the message, and post it to the chat webhook if one is configured."""
    redacted = _build_redaction().apply(message)
    log.log(level, redacted)
    if webhook := os.environ.get(WEBHOOK_ENV_VAR):
        status = (
            HttpClient()
            .call(
                build_json_request(
                    "POST", webhook, json.dumps({"content": redacted}).encode()
                )
            )
            .status
        )
        if status not in (200, 204):
            log.warning("the webhook answered with status %s", status)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _parse_utc_timestamp(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            "must look like 2026-03-09T07:20, in UTC unless it names a zone"
        ) from None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
