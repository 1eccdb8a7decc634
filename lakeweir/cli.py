"""Command line entry points, run with ``python -m lakeweir JOB ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweir.errors import (
    BatchFailedError,
    BatchAlreadyFinishedError,
    FileValidationError,
)
from lakeweir.operators.catalog import (
    to_feed_schema,
    build_contract,
    get_catalog_columns,
)
from lakeweir.operators.shape import Run
from lakeweir.operators.verdicts import HARD_POLICY, SOFT_POLICY
from lakeweir.plans import (
    gate,
    history_job,
    ingest,
    inventory,
    loads,
    purge,
    redrive,
    tagging,
)
from lakeweir.plans.consent_chain import run_chain
from lakeweir.plans.consent_reports import get_current_consent
from lakeweir.session import build_session
from lakeweir.sources.files import scan_json_lines
from lakeweir.streaming import consent, topics

_KAFKA_PREFIX = "kafka://"


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, flatten and deduplicate new JSON Lines files as one batch."""
    print(ingest.ingest_files(spark, args.batch_id, args.files, args.root).asDict())


def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the change set for a prepared batch without modifying the history table."""
    prepared_path = args.prepared or ingest.get_prepared_folder(args.root)
    run = Run(args.run_id, args.run_time)
    spec = history_job.STRICT_SPEC if args.strict else history_job.NIGHTLY_SPEC
    history_job.build_from_storage(
        spark,
        prepared_path,
        args.table,
        args.root,
        args.batch_id,
        run,
        spec,
        args.tags,
        args.first_load,
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch's change set into the history table, unless it is stale or already merged."""
    table = history_job.open_history_for_write(spark, args.table, args.first_load)
    history_job.merge_change_set(table, args.root, args.batch_id)


def _run_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, history and merge for one batch, resuming from the first unfinished stage."""
    table = history_job.open_history_for_write(spark, args.table, args.first_load)
    lines = scan_json_lines(spark, args.files, args.batch_id)
    if not run_chain(
        lines, table, args.root, args.batch_id, Run(args.run_id, args.run_time)
    ):
        raise BatchFailedError(f"Batch {args.batch_id} has no valid event")


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge deleted phone numbers from all three stages and print the unused history folders awaiting expiry."""
    prepared_path = args.prepared or ingest.get_prepared_folder(args.root)
    history_table = history_job.open_history_for_write(spark, args.table)
    purge.purge_deleted(
        purge.ConsentStores(args.lines, prepared_path, history_table),
        args.root,
        args.run_id,
    )
    print(*history_table.unused_folders(), sep="\n")


def _run_import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the history table from a Parquet export of an existing history."""
    history_job.import_history(spark.read.parquet(args.folder), args.table)


def _run_contract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a catalog table's columns to a new schema table as a feed's data contract for the quality gate."""
    contracts_df = build_contract(
        spark.read.parquet(args.assets), spark.read.parquet(args.relations)
    )
    table_contract_df = contracts_df.filter(
        F.concat_ws("/", "community", "schema_name", "table_name") == args.catalog_table
    )
    to_feed_schema(table_contract_df, args.feed, args.schema_version).write.parquet(
        args.schemas
    )


def _run_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a dated landing folder against its feed's contract and publish the data that passes."""
    policy = SOFT_POLICY if args.report_only else HARD_POLICY
    gate.run_gate_on_folder(
        spark.read.parquet(args.schemas),
        args.folder,
        args.feed,
        args.schema_version,
        args.root,
        policy,
    )


def _run_redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover files in a landing folder that fail the quality gate only because of their layout."""
    redrive.redrive_folder(
        spark.read.parquet(args.schemas),
        args.folder,
        args.feed,
        args.schema_version,
        args.root,
    )


def _run_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inventory all objects under a folder and flag truncated or duplicate ones."""
    inventory.refresh_inventory_from_folder(spark, args.folder, args.root)


def _read_catalog_columns(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return get_catalog_columns(
        spark.read.parquet(args.assets), spark.read.parquet(args.relations)
    )


def _run_tag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tag catalog columns based on the masking policies in a folder of DDL scripts."""
    tagging.tag_folder(
        args.folder, _read_catalog_columns(spark, args), args.root, args.owner
    )


def _run_tag_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tag catalog columns based on each table's latest CREATE script and report dropped masking policies."""
    tagging.track_folder_tag_changes(
        args.folder, _read_catalog_columns(spark, args), args.root, args.owner
    )


def _run_webhook(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a Parquet folder of webhook calls into tagging requests."""
    tagging.process_webhooks(
        spark.read.parquet(args.folder),
        spark.read.parquet(args.tickets),
        args.root,
        args.run_id,
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export current consent records to a dated folder if the history table was loaded today."""
    consent_df = get_current_consent(history_job.read_history(spark, args.table))
    schema_name, _, table_name = args.source.partition(".")
    audit_df = spark.read.parquet(args.audit)
    export = loads.export_if_fresh(
        consent_df,
        audit_df,
        (schema_name, table_name),
        args.root,
        args.run_time,
        args.hand_over,
    )
    if export.folder is None:
        raise BatchFailedError(f"{args.source} has not been loaded today")
    if export.hand_over:
        print(export.hand_over)


def _parse_topic_location(args: argparse.Namespace) -> topics.KafkaCluster | str:
    if not args.messages.startswith(_KAFKA_PREFIX):
        return args.messages
    return topics.KafkaCluster(
        args.messages.removeprefix(_KAFKA_PREFIX),
        dict(pair.split("=", 1) for pair in args.kafka),
    )


def _run_consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log messages from the given topics, resuming where the last run stopped."""
    topics.log_messages(
        topics.read_topic(spark, _parse_topic_location(args), args.topics),
        args.root,
        args.every,
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the current consent for each phone number to a topic."""
    history_df = history_job.read_history(spark, args.table)
    messages_df = consent.build_current_consent_messages(
        history_df, spark.read.parquet(args.schemas)
    )
    topics.write_topic(messages_df, _parse_topic_location(args), args.run_id)


_ARGUMENTS = {
    "catalog_table": {
        "help": "COMMUNITY/SCHEMA/TABLE, exactly as the catalog spells them"
    },
    "files": {"nargs": "+", "help": "new JSON Lines files"},
    "folder": {"help": "folder to read"},
    "topics": {"nargs": "*", "help": "topics to subscribe to; all if none are given"},
    "--assets": {"required": True, "help": "Parquet export of the catalog's assets"},
    "--audit": {"required": True, "help": "Parquet table of loads"},
    "--batch-id": {"required": True, "help": "name of the batch's dated folders"},
    "--every": {"help": "keep polling at this interval, such as '1 minute'"},
    "--feed": {"required": True, "help": "name of the feed in the schema table"},
    "--first-load": {
        "action": "store_true",
        "help": "start from an empty history if there is none yet",
    },
    "--hand-over": {
        "action": "store_true",
        "help": "print the export's location for the next job",
    },
    "--kafka": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Kafka client property",
    },
    "--lines": {
        "required": True,
        "help": "folder of dated Parquet batches of raw lines",
    },
    "--messages": {
        "required": True,
        "help": "kafka://HOST:PORT, or a folder of messages",
    },
    "--owner": {
        "nargs": 2,
        "metavar": ("SCHEMA", "TABLE"),
        "help": "the table to which all scripts belong",
    },
    "--prepared": {
        "help": "folder of prepared batches, or of one batch's files; ROOT/prepared by default"
    },
    "--relations": {
        "required": True,
        "help": "Parquet export of the catalog's relations",
    },
    "--report-only": {
        "action": "store_true",
        "help": "run the soft audit, which publishes nothing",
    },
    "--root": {"required": True, "help": "folder under which the job writes"},
    "--run-id": {"required": True, "help": "name of this run; a retry uses the same"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 instant with an offset; now by default",
    },
    "--schema-version": {
        "required": True,
        "type": int,
        "help": "version of the feed's contract",
    },
    "--schemas": {
        "required": True,
        "help": "Parquet table of contracts and message schemas",
    },
    "--source": {
        "default": "refined.CONSENT_HISTORY",
        "help": "SCHEMA.TABLE that must be fresh",
    },
    "--strict": {
        "action": "store_true",
        "help": "never lose a known consent, and let states return",
    },
    "--table": {
        "required": True,
        "help": "the history table's folder; for reading, also plain Parquet or a name",
    },
    "--tags": {"default": "", "help": "key:value,key:value list for the output"},
    "--tickets": {"required": True, "help": "Parquet export of the tickets"},
}

_JOBS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "ingest": (_run_ingest, "files --batch-id --root"),
    "history": (
        _run_history,
        "--batch-id --root --table --run-id --run-time --prepared --tags --strict --first-load",
    ),
    "merge": (_run_merge, "--batch-id --root --table --first-load"),
    "chain": (
        _run_chain,
        "files --batch-id --root --table --run-id --run-time --first-load",
    ),
    "purge": (_run_purge, "--lines --prepared --table --root --run-id"),
    "import-history": (_run_import_history, "folder --table"),
    "contract": (
        _run_contract,
        "catalog_table --assets --relations --feed --schema-version --schemas",
    ),
    "gate": (
        _run_gate,
        "folder --feed --schema-version --schemas --root --report-only",
    ),
    "redrive": (_run_redrive, "folder --feed --schema-version --schemas --root"),
    "inventory": (_run_inventory, "folder --root"),
    "tag": (_run_tag, "folder --assets --relations --root --owner"),
    "tag-changes": (_run_tag_changes, "folder --assets --relations --root --owner"),
    "webhook": (_run_webhook, "folder --tickets --root --run-id"),
    "export": (_run_export, "--table --audit --root --source --run-time --hand-over"),
    "consume": (_run_consume, "topics --messages --kafka --root --every"),
    "publish": (_run_publish, "--table --schemas --messages --kafka --run-id"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeweir", description="Run one job of the data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(job=job, run_time=datetime.now(UTC))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return exit status 1 if the batch cannot proceed."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(build_session(), args)
    except (BatchFailedError, BatchAlreadyFinishedError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        if isinstance(error, FileValidationError):
            for path, verdict in error.failed.orderBy("file_path").toLocalIterator():
                print(f"{path} ({verdict})", file=sys.stderr)
        return 1
    return 0
