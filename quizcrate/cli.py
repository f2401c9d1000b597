"""Export a question bank as one archive per owner, and audit, verify or import the result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from quizcrate.catalog import get_named_queries
from quizcrate.formats.mail import DEFAULT_MESSAGE_TEMPLATE, MessageTemplate
from quizcrate.jobs.blocks import publish_question_blocks
from quizcrate.jobs.cleaning import clean_snapshot
from quizcrate.jobs.documents import render_bundle_documents
from quizcrate.jobs.erasure import erase_owners
from quizcrate.jobs.export import export_bundles
from quizcrate.jobs.importing import import_bundles
from quizcrate.jobs.messages import write_delivery_messages
from quizcrate.jobs.publishing import (
    publish_delivery_list,
    publish_record_table,
    upsert_owner_profiles,
)
from quizcrate.jobs.verify import verify_archives
from quizcrate.jobs.volumes import split_large_bundles
from quizcrate.layout import ARCHIVES_ONLY, DEFAULT_LAYOUT
from quizcrate.plans.delivery import delivery_list
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import job_scope, session_builder
from quizcrate.sources.images import ImageFolder, ImageStore, read_assets, scan_assets
from quizcrate.sources.snapshot import (
    Snapshot,
    SnapshotError,
    load_snapshot,
    read_tables,
)
from quizcrate.storage import Folder
from quizcrate.streaming.assets import AssetArrivalStream
from quizcrate.streaming.base import FileStreamSources
from quizcrate.streaming.owners import (
    EditingSessionStream,
    OwnerProfileStream,
    QualifiedOwnerStream,
)
from quizcrate.streaming.placements import (
    ChallengeRecordStream,
    DailyPlacementStream,
    PlacementIntakeStream,
)

_STREAMS = {
    "owner_profiles": OwnerProfileStream,
    "qualified_owners": QualifiedOwnerStream,
    "editing_sessions": EditingSessionStream,
    "challenge_records": ChallengeRecordStream,
    "placement_intake": PlacementIntakeStream,
    "daily_placements": DailyPlacementStream,
    "asset_arrivals": AssetArrivalStream,
}

Arguments = argparse.Namespace


def _load_snapshot(spark: SparkSession, args: Arguments) -> Snapshot:
    return (
        load_snapshot(spark, args.snapshot)
        if args.snapshot
        else read_tables(spark, args.tables)
    )


def _load_assets(spark: SparkSession, args: Arguments) -> ImageStore:
    return (
        ImageFolder(args.images)
        if args.images
        else read_assets(spark, args.snapshot or args.tables)
    )


def _build_export_rules(args: Arguments) -> ExportRules:
    return ExportRules(args.more_than, args.recent_after, args.link_prefix)


def _print_counts(df: DataFrame, column: str) -> dict[str, int]:
    counts = dict(df.groupBy(column).count().collect())
    for value, count in sorted(counts.items()):
        print(f"{value}: {count}")
    return counts


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Write one folder and one archive per owner above the export threshold."""
    layout = ARCHIVES_ONLY if args.no_folders else DEFAULT_LAYOUT
    selected_owners = spark.read.parquet(Folder(args.only).uri) if args.only else None
    inputs = _load_snapshot(spark, args), _load_assets(spark, args)
    _print_counts(
        export_bundles(
            *inputs,
            args.output,
            _build_export_rules(args),
            layout,
            selected_owners,
            args.update,
        ).actions,
        "action",
    )


def _run_volumes(spark: SparkSession, args: Arguments) -> None:
    """Split each owner's bundle into self-contained archives."""
    inputs = _load_snapshot(spark, args), _load_assets(spark, args)
    print(
        f"volumes: {split_large_bundles(*inputs, args.output, _build_export_rules(args), args.records).count()}"
    )


def _run_documents(spark: SparkSession, args: Arguments) -> None:
    """Write each owner's questions as DOCX documents."""
    inputs = _load_snapshot(spark, args), _load_assets(spark, args)
    print(
        f"documents: {render_bundle_documents(*inputs, args.output, _build_export_rules(args)).count()}"
    )


def _run_verify(spark: SparkSession, args: Arguments) -> int:
    """Check the archives in the output folder against the snapshot. Exits with 1 if any is not ok."""
    results = verify_archives(
        _load_snapshot(spark, args),
        _load_assets(spark, args),
        args.output,
        _build_export_rules(args),
    )
    return 1 if _print_counts(results, "status").keys() - {"ok"} else 0


def _run_import(spark: SparkSession, args: Arguments) -> None:
    """Read a folder of archives back into tables."""
    result = import_bundles(spark, args.archives, args.output)
    print(
        f"imported: {result.profiles.count()}\nquarantined: {result.quarantine.count()}"
    )


def _run_clean(spark: SparkSession, args: Arguments) -> None:
    """Write a snapshot with unique ids and valid foreign keys, and quarantine the rejected rows."""
    clean_snapshot(_load_snapshot(spark, args), args.output).orderBy(
        "table_name", "outcome"
    ).show(100, truncate=False)


def _run_profiles(spark: SparkSession, args: Arguments) -> None:
    """Upsert the snapshot's owner profiles into a stored table."""
    _print_counts(
        upsert_owner_profiles(
            _load_snapshot(spark, args), args.output, _build_export_rules(args)
        ),
        "action",
    )


def _run_records(spark: SparkSession, args: Arguments) -> None:
    """Publish all records as a table partitioned by month, or refresh its latest partitions."""
    _print_counts(
        publish_record_table(_load_snapshot(spark, args), args.output, args.from_month),
        "month",
    )


def _run_mailing_list(spark: SparkSession, args: Arguments) -> None:
    """Publish the delivery address for each archive."""
    _print_counts(
        publish_delivery_list(
            _load_snapshot(spark, args), args.output, _build_export_rules(args)
        ),
        "address_source",
    )


def _run_messages(spark: SparkSession, args: Arguments) -> None:
    """Write a ready-to-send email for each archive in the output folder whose owner has a usable address."""
    deliveries = delivery_list(_load_snapshot(spark, args), _build_export_rules(args))
    template = MessageTemplate(args.sender, args.subject, args.body)
    _print_counts(write_delivery_messages(deliveries, args.output, template), "status")


def _run_blocks(spark: SparkSession, args: Arguments) -> None:
    """Publish all questions and explanations as a table of typed blocks."""
    _print_counts(
        publish_question_blocks(_load_snapshot(spark, args), args.output), "status"
    )


def _run_erase(spark: SparkSession, args: Arguments) -> None:
    """Write a snapshot and image store that exclude the given owners and any content only they use."""
    assets = (
        scan_assets(spark, args.images).drop("error")
        if args.images
        else _load_assets(spark, args)
    )
    owners = spark.read.parquet(Folder(args.owners).uri)
    _print_counts(
        erase_owners(
            _load_snapshot(spark, args),
            assets,
            owners,
            args.output,
            _build_export_rules(args),
        ),
        "table_name",
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that incrementally updates a table from input feeds."""
    job = _STREAMS[args.name](
        _load_snapshot(spark, args),
        FileStreamSources(args.feeds),
        args.output,
        _build_export_rules(args),
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.run(**trigger)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    result = get_named_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(Folder(args.output).uri)
    else:
        result.show()


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    snapshot, images, rules, output = parents = tuple(
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source = snapshot.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--snapshot", help="a database export, with public.<table>/1/*.parquet"
    )
    source.add_argument("--tables", help="a folder with <table>.parquet")
    images.add_argument(
        "--images", help="the image folder (default: asset.parquet beside the tables)"
    )
    rules.add_argument(
        "--more-than",
        type=int,
        default=DEFAULT_RULES.more_than,
        help="the export threshold",
    )
    rules.add_argument(
        "--recent-after", default=DEFAULT_RULES.recent_after, help="the recency cutoff"
    )
    rules.add_argument(
        "--link-prefix",
        default=DEFAULT_RULES.link_prefix,
        help="what image links start with",
    )
    output.add_argument(
        "--output", required=True, help="the output folder, on shared storage"
    )
    return parents


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quizcrate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    snapshot, images, rules, output = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    export = add_command("export", _run_export, snapshot, images, rules, output)
    export.add_argument(
        "--update",
        action="store_true",
        help="skip bundles that are finished and unchanged",
    )
    export.add_argument(
        "--only", help="a Parquet table of the user_id values to export"
    )
    export.add_argument("--no-folders", action="store_true", help="write archives only")
    volumes = add_command("volumes", _run_volumes, snapshot, images, rules, output)
    volumes.add_argument("--records", type=int, default=500, help="records per volume")
    add_command("documents", _run_documents, snapshot, images, rules, output)
    add_command("verify", _run_verify, snapshot, images, rules, output)
    add_command("import", _run_import, output).add_argument(
        "--archives", required=True, help="a folder of ZIP files"
    )
    add_command("clean", _run_clean, snapshot, output)
    add_command("profiles", _run_profiles, snapshot, rules, output)
    add_command("records", _run_records, snapshot, output).add_argument(
        "--from-month", help="yyyy-MM to refresh from"
    )
    add_command("mailing-list", _run_mailing_list, snapshot, rules, output)
    messages = add_command("messages", _run_messages, snapshot, rules, output)
    messages.add_argument(
        "--sender", required=True, help="the address that the messages come from"
    )
    messages.add_argument("--subject", default=DEFAULT_MESSAGE_TEMPLATE.subject)
    messages.add_argument("--body", default=DEFAULT_MESSAGE_TEMPLATE.body)
    add_command("blocks", _run_blocks, snapshot, output)
    erase = add_command("erase", _run_erase, snapshot, images, rules, output)
    erase.add_argument(
        "--owners", required=True, help="a Parquet table of the user_id values to erase"
    )

    stream = add_command("stream", _run_stream, snapshot, rules, output)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--feeds",
        required=True,
        help="a folder in which <table>/*.parquet files arrive",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = add_command("query", _run_query)
    queries = get_named_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:26}{inspect.getdoc(query_fn)}" for name, query_fn in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("--tables", required=True, help="a folder with <table>.parquet")
    query.add_argument(
        "--output", help="a new folder for the result (default: show its first rows)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("quizcrate").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        # Skip cleanup for named queries: they have no output folder, so their files on shared storage must be kept.
        with nullcontext() if args.run is _run_query else job_scope(spark):
            return args.run(spark, args) or 0
    except SnapshotError as error:
        parser.error(str(error))
