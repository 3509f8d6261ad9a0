"""Command-line interface with one subcommand per job. Jobs log their progress and exit non-zero on failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillage import schemas
from tillage.ml import scoring
from tillage.ml.models import ForestSize
from tillage.ml.tracking import RunLog
from tillage.ml.training import compare_models, tune_forest
from tillage.plans import bronze, corrections, gold, silver
from tillage.plans.refresh import (
    MAX_SMALL_FILES,
    refresh,
    table_totals,
    refresh_incrementally,
)
from tillage.plans.reporting import (
    FEED_REPORTS,
    REPORTS,
    publish_feed_report,
    publish_report,
)
from tillage.quality import suites
from tillage.quality.feed import gate_batches, exclude_quarantined_records
from tillage.session import build_session, estimated_bytes, tune_shuffle_partitions
from tillage.sources.csv_exports import read_export_files
from tillage.sources.raw import read_validated_parquet
from tillage.sources.replay import watch_folder
from tillage.sources.samples import SAMPLE_ROWS, generate_sample_purchases
from tillage.storage.compaction import compact_all, get_partition_stats
from tillage.storage.lake import Lake
from tillage.storage.plain import PlainTable
from tillage.storage.sizing import MEGABYTE
from tillage.storage.table import Table
from tillage.storage.vacuum import RETENTION, vacuum
from tillage.streaming import layers, monitors
from tillage.streaming.scoring import score_stream

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100

_FEED_STREAMS = {
    "all-layers": layers.update_all_layers,
    "bronze": layers.ingest_records,
    "silver": layers.clean_into_silver,
    "gold": layers.clean_into_gold,
    "health": monitors.monitor_health,
    "sliding-revenue": monitors.track_sliding_revenue,
}

# A job returns False if it ran to completion but has a failure to report.
Job = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = _build_parser().parse_args(argv)
    _set_up_logging(options.log_file)
    spark = build_session(f"tillage {options.command}", dict(options.conf))
    log.info("%s started", options.command)
    try:
        succeeded = options.job(spark, options) is not False
    except Exception:
        log.exception("%s failed", options.command)
        raise
    log.info("%s %s", options.command, "finished" if succeeded else "found failures")
    return 0 if succeeded else 1


def _build_bronze(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze with raw purchases."""
    bronze.load_bronze(Lake(spark, options.lake), _load_purchases(spark, options))


def _build_silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver from bronze."""
    lake = Lake(spark, options.lake)
    _configure_shuffle(lake.bronze.read())
    silver.build_silver(lake)
    if options.quarantine:
        silver.quarantine_rejected(lake, lake.bronze.read())


def _build_gold(spark: SparkSession, options: Namespace) -> None:
    """Build the gold tables from silver and train the random forest."""
    gold.build_gold(Lake(spark, options.lake), _get_forest_size(options))


def _refresh_layers(spark: SparkSession, options: Namespace) -> None:
    """Run a full refresh of bronze, silver and gold in order."""
    lake = Lake(spark, options.lake)
    purchases_df = _load_purchases(spark, options)
    _configure_shuffle(purchases_df)
    refresh(lake, purchases_df, _get_forest_size(options))
    _show(table_totals(lake))


def _load_csv(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze with CSV exports and quarantine malformed lines."""
    results_df = bronze.load_csv_lines(
        Lake(spark, options.lake), read_export_files(spark, options.source)
    )
    _show(results_df.groupBy("status").count())


def _validate_feed(spark: SparkSession, options: Namespace) -> None:
    """Publish feed batches that pass validation and quarantine the rest."""
    feed_df = read_validated_parquet(spark, options.source, schemas.FEED)
    _configure_shuffle(feed_df)
    _show(gate_batches(Lake(spark, options.lake), feed_df).groupBy("passed").count())


def _load_feed(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load a feed into bronze, silver and gold, excluding quarantined records."""
    lake = Lake(spark, options.lake)
    feed_df = read_validated_parquet(spark, options.source, schemas.FEED)
    history_dfs = [lake.silver.read()] if lake.silver.versions.latest() else []
    _configure_shuffle(feed_df, *history_dfs)
    if options.gate:
        gate_batches(lake, feed_df)
    refresh_incrementally(
        lake,
        exclude_quarantined_records(lake, feed_df),
        max_small_files=options.max_small_files,
    )


def _retract_batches(spark: SparkSession, options: Namespace) -> None:
    """Retract loaded feed batches from bronze, silver and gold without a full rebuild."""
    lake = Lake(spark, options.lake)
    _configure_shuffle(lake.bronze.read())
    corrections.retract_batches(lake, options.batch_ids)


def _normalize_labels(spark: SparkSession, options: Namespace) -> None:
    """Normalize label case and whitespace in silver and propagate the changes to gold."""
    lake = Lake(spark, options.lake)
    _configure_shuffle(lake.silver.read())
    corrections.repair_labels(lake)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill one silver category from a more complete set of raw purchases."""
    purchases_df = read_validated_parquet(spark, options.source, schemas.PURCHASE)
    _configure_shuffle(purchases_df)
    silver.backfill_category(Lake(spark, options.lake), purchases_df, options.category)


def _check_quality(spark: SparkSession, options: Namespace) -> bool:
    """Run data quality checks on all three layers, and fail if any check fails."""
    results_df = suites.check_all(Lake(spark, options.lake), options.min_rows).cache()
    failures_df = results_df.filter("NOT passed")
    _show(suites.summarise_checks_by_layer(results_df))
    _show(failures_df)
    return failures_df.isEmpty()


def _publish_reports(spark: SparkSession, options: Namespace) -> None:
    """Publish reports on the stored layers as gold tables."""
    lake = Lake(spark, options.lake)
    _configure_shuffle(
        *(
            table.read()
            for table in (lake.bronze, lake.silver)
            if table.versions.latest()
        )
    )
    for name in options.names:
        _show(publish_report(lake, name).read())


def _publish_feed_reports(spark: SparkSession, options: Namespace) -> None:
    """Publish reports that compare a feed load with silver and the model."""
    lake = Lake(spark, options.lake)
    feed_df = read_validated_parquet(spark, options.source, schemas.FEED)
    _configure_shuffle(
        feed_df, *([lake.silver.read()] if lake.silver.versions.latest() else [])
    )
    for name in options.names:
        _show(publish_feed_report(lake, name, feed_df).read())


def _tune_forest(spark: SparkSession, options: Namespace) -> None:
    """Tune the random forest size on the validation set and save the best model."""
    lake = Lake(spark, options.lake)
    _show(tune_forest(lake.silver.read(), RunLog(lake)))


def _compare_models(spark: SparkSession, options: Namespace) -> None:
    """Compare linear regression, random forest and gradient-boosted trees, and save the best model."""
    lake = Lake(spark, options.lake)
    _show(compare_models(lake.silver.read(), RunLog(lake)))


def _score_requests(spark: SparkSession, options: Namespace) -> None:
    """Predict purchase amounts for scoring requests with a saved model."""
    lake = Lake(spark, options.lake)
    requests_df = read_validated_parquet(spark, options.source, schemas.SCORING_REQUEST)
    scoring.predictions(lake).overwrite(
        scoring.score(requests_df, RunLog(lake).load_model(options.run_id))
    )


def _stream_feed(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on feed files as they arrive in a directory."""
    lake = Lake(spark, options.lake)
    _configure_shuffle(
        *(
            table.read()
            for table in (lake.feed_records, lake.silver)
            if table.versions.latest()
        )
    )
    feed_df = watch_folder(
        spark, options.source, schemas.FEED, options.files_per_increment
    )
    _FEED_STREAMS[options.into](lake, feed_df, options.every)


def _score_request_stream(spark: SparkSession, options: Namespace) -> None:
    """Predict purchase amounts for scoring requests as their files arrive in a directory."""
    lake = Lake(spark, options.lake)
    requests_df = watch_folder(
        spark, options.source, schemas.SCORING_REQUEST, options.files_per_increment
    )
    score_stream(
        lake, requests_df, RunLog(lake).load_model(options.run_id), options.every
    )


def _compact(spark: SparkSession, options: Namespace) -> bool:
    """Compact each table's small files. If a table fails, continue with the others and exit non-zero."""
    target_bytes = (
        None if options.target_mb is None else int(options.target_mb * MEGABYTE)
    )
    report_df = compact_all(spark, options.tables, target_bytes)
    report_df.show(len(options.tables), truncate=False)
    return report_df.filter("status = 'failed'").isEmpty()


def _vacuum(spark: SparkSession, options: Namespace) -> None:
    """Print table directories that have been unreferenced for the retention period, one per line (dry run)."""
    for path in options.tables:
        for stale in vacuum(
            Table(spark, path), timedelta(days=options.days), dry_run=True
        ).toLocalIterator():
            print(stale.folder)


def _show_inventory(spark: SparkSession, options: Namespace) -> None:
    """Show row counts, file counts and sizes in bytes for each table's largest partitions."""
    for path in options.tables:
        _show(
            get_partition_stats(Table(spark, path)).orderBy(
                "total_bytes", ascending=False
            )
        )


def _check_parquet(spark: SparkSession, options: Namespace) -> bool:
    """Run the bronze or silver checks on plain Parquet files, and fail if any check fails."""
    suite = suites.silver_suite if options.silver else suites.bronze_suite
    failures_df = (
        suite(PlainTable(spark, options.source).rows, options.min_rows)
        .filter("NOT passed")
        .cache()
    )
    _show(failures_df)
    return failures_df.isEmpty()


def _compact_parquet(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of a plain Parquet table and print the new table's path."""
    print(PlainTable(spark, options.source).compacted(options.below).path)


def _clean_parquet(spark: SparkSession, options: Namespace) -> None:
    """Clean plain Parquet files of raw purchases into a plain silver table, and print its path."""
    source = PlainTable(spark, options.source)
    _configure_shuffle(source.rows)
    print(silver.clean_plain_table(source, options.below).path)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a table's current snapshot to a new directory of plain Parquet files for other tools to read."""
    Table(spark, options.table).read().write.parquet(options.to)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillage", description="Build and maintain a lake of purchases."
    )
    parser.add_argument(
        "--log-file", type=Path, help="also write the progress log to this file"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    lake, source, purchases, forest, model, stream, tables = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("lake", help="the lake's root folder")
    source.add_argument("--source", required=True, help="the input file or folder")
    input_group = purchases.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--source", help="a Parquet file or folder of raw purchases"
    )
    input_group.add_argument(
        "--sample",
        type=int,
        nargs="?",
        const=SAMPLE_ROWS,
        metavar="ROWS",
        help="use sample purchases",
    )
    forest.add_argument("--trees", type=int, default=ForestSize.num_trees)
    forest.add_argument("--depth", type=int, default=ForestSize.max_depth)
    forest.add_argument("--no-model", action="store_true", help="write the tables only")
    model.add_argument(
        "--run-id", type=int, help="the run whose model to use; by default the latest"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )
    stream.add_argument("--files-per-increment", type=int, default=1000)
    tables.add_argument("tables", nargs="+", metavar="table", help="a table's path")

    add_command("bronze", _build_bronze, lake, purchases)
    add_command("silver", _build_silver, lake).add_argument(
        "--quarantine", action="store_true", help="store the rejected rows"
    )
    add_command("gold", _build_gold, lake, forest)
    add_command("refresh", _refresh_layers, lake, purchases, forest)
    add_command("load-csv", _load_csv, lake, source)
    add_command("gate-feed", _validate_feed, lake, source)
    load_feed = add_command("load-feed", _load_feed, lake, source)
    load_feed.add_argument(
        "--gate", action="store_true", help="first hold back the load's faulty batches"
    )
    load_feed.add_argument(
        "--max-small-files",
        type=int,
        default=MAX_SMALL_FILES,
        help="compact partitions with more",
    )
    add_command("withdraw", _retract_batches, lake).add_argument(
        "batch_ids", nargs="+", type=int, metavar="batch_id"
    )
    add_command("repair-labels", _normalize_labels, lake)
    add_command("backfill", _backfill, lake, source).add_argument(
        "--category", required=True
    )
    add_command("quality", _check_quality, lake).add_argument(
        "--min-rows", type=int, default=suites.MIN_ROWS
    )
    add_command("report", _publish_reports, lake).add_argument(
        "names", nargs="+", choices=REPORTS
    )
    add_command("feed-report", _publish_feed_reports, lake, source).add_argument(
        "names", nargs="+", choices=FEED_REPORTS
    )
    add_command("tune", _tune_forest, lake)
    add_command("compare", _compare_models, lake)
    add_command("score", _score_requests, lake, source, model)
    add_command("stream", _stream_feed, lake, source, stream).add_argument(
        "--into", required=True, choices=_FEED_STREAMS
    )
    add_command("stream-score", _score_request_stream, lake, source, stream, model)
    add_command("compact", _compact, tables).add_argument(
        "--target-mb", type=float, help="by default 4 to 128"
    )
    add_command("vacuum", _vacuum, tables).add_argument(
        "--days", type=float, default=RETENTION.days
    )
    add_command("inventory", _show_inventory, tables)
    check_plain = add_command("check-plain", _check_parquet, source)
    check_plain.add_argument(
        "--silver", action="store_true", help="the table holds silver rows"
    )
    check_plain.add_argument("--min-rows", type=int, default=suites.MIN_ROWS)
    for name, job in (
        ("compact-plain", _compact_parquet),
        ("clean-plain", _clean_parquet),
    ):
        add_command(name, job, source).add_argument(
            "--below", required=True, help="the folder to make the new table in"
        )
    export = add_command("export", _export)
    export.add_argument("table", help="the table's path")
    export.add_argument("--to", required=True, help="a folder that does not exist yet")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _set_up_logging(log_file: Path | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("{asctime} {levelname} {name}: {message}", style="{")
        )
    package_log = logging.getLogger("tillage")
    package_log.handlers = handlers
    package_log.setLevel(logging.INFO)


def _load_purchases(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.source:
        return read_validated_parquet(spark, options.source, schemas.PURCHASE)
    return generate_sample_purchases(spark, options.sample)


def _configure_shuffle(*input_dfs: DataFrame) -> None:
    """Tune the shuffle partition count for the largest of a job's stored inputs."""
    if input_dfs:
        tune_shuffle_partitions(
            input_dfs[0].sparkSession, max(map(estimated_bytes, input_dfs))
        )


def _get_forest_size(options: Namespace) -> ForestSize | None:
    return None if options.no_model else ForestSize(options.trees, options.depth)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
