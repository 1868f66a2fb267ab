"""The command line: one subcommand per job, for a scheduler or a service manager to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from freightloom.analytics.catalog import ANALYSES
from freightloom.analytics.revenue import write_shipment_summary
from freightloom.config import Settings, SettingsError, require_populated_store
from freightloom.events.cleaning import clean_events
from freightloom.events.encoding import encode_events, write_payload_lines
from freightloom.loading.backfill import backfill_from_archive
from freightloom.loading.compaction import compact_status_history
from freightloom.loading.loads import Batch, load_batch
from freightloom.loading.profiles import upsert_customer_profiles
from freightloom.loading.repair import repair_keyed_tables
from freightloom.models.churn import (
    get_customer_bookings,
    score_churn,
    train_churn_model,
)
from freightloom.models.jobs import MODELS, score_bookings, train_model
from freightloom.plans.export import export_zones
from freightloom.plans.refresh import (
    publish_reports,
    refresh_historical,
    refresh_operational,
)
from freightloom.plans.whole_flow import run_event_pipeline, run_message_pipeline
from freightloom.quality.checks import (
    implausible_values,
    build_quality_report,
    unknown_categories,
)
from freightloom.quality.gaps import status_history_gaps
from freightloom.quality.lifecycle import check_shipment_lifecycle
from freightloom.reports.catalog import register_views
from freightloom.schema import EVENT, STORED_TABLES
from freightloom.session import RECOMMENDED_SETTINGS
from freightloom.sources.files import Folder
from freightloom.sources.scratch import materialize
from freightloom.sources.store import TableStore
from freightloom.sources.topic import KafkaTopic
from freightloom.streaming import (
    arrival,
    dashboards,
    fleet,
    shipment_watch,
    topic_health,
)
from freightloom.streaming.archive import read_archive
from freightloom.streaming.ingest import run_ingest
from freightloom.streaming.job import await_all
from freightloom.streaming.live_report import LiveRevenueReport
from freightloom.streaming.monitor import Monitor

EXIT_CHECKS_FAILED = 3
"""The exit status of a job that found failing quality checks. Errors exit with 1, bad usage or settings with 2."""

MONITORS: dict[str, type[Monitor]] = {
    "latest-status": shipment_watch.LatestStatus,
    "delay-alerts": shipment_watch.DelayAlerts,
    "silent-shipments": shipment_watch.SilentShipments,
    "pickup-to-delivery": shipment_watch.PickupToDelivery,
    "delivery-eta": arrival.DeliveryEta,
    "vehicle-sessions": fleet.VehicleSessions,
    "hourly-status-counts": dashboards.HourlyStatusCounts,
    "sliding-ontime-rate": dashboards.SlidingOnTimeRate,
    "revenue-by-region": dashboards.RevenueByRegion,
    "dedup-messages": topic_health.MessageDeduplicator,
    "arrival-lag": topic_health.ArrivalLag,
}


def ingest(spark: SparkSession, settings: Settings) -> None:
    """Stream the topic into the raw archive and the stored tables."""
    if settings.live_revenue_report:
        report = LiveRevenueReport(
            settings.open_folder_store(spark),
            f"{settings.zone('monitors')}/revenue/monthly",
        )
        run_ingest(spark, settings, after_load=report.update)
    else:
        run_ingest(spark, settings)


def load(spark: SparkSession, settings: Settings, events: str, label: str) -> None:
    """Load a Parquet table of typed events as one batch. A repeat with the same label adds nothing."""
    batch = Batch.of(clean_events(_read_events(spark, events)), label)
    load_batch(batch, settings.open_store(spark))


def load_and_publish(
    spark: SparkSession, settings: Settings, events: str, label: str
) -> int:
    """Clean a Parquet table of typed events into the processed zone, load it, check and publish all reports."""
    return (
        EXIT_CHECKS_FAILED
        if run_event_pipeline(_read_events(spark, events), settings, label).failures
        else 0
    )


def upsert_customers(spark: SparkSession, settings: Settings, events: str) -> None:
    """Update customers from a Parquet table of typed events, so that the newest details win."""
    upsert_customer_profiles(
        clean_events(_read_events(spark, events)), settings.open_folder_store(spark)
    )


def send(
    spark: SparkSession, settings: Settings, events: str, folder: str | None
) -> None:
    """Encode a Parquet table of typed events as JSON messages, and write them to Kafka or a folder."""
    payloads = encode_events(_read_events(spark, events))
    if folder is not None:
        write_payload_lines(payloads, folder)
    elif isinstance(settings.topic, KafkaTopic):
        settings.topic.publish(payloads)
    else:
        raise SettingsError("Give --folder, or a Kafka 'topic' in the settings")


def check(spark: SparkSession, settings: Settings) -> int:
    """Run the checks that gate a refresh."""
    results = build_quality_report(
        require_populated_store(settings.open_store(spark)).read_stored_tables()
    ).collect()
    for result in results:
        print(
            f"{result.table_name}.{result.column_name} {result.check_name}: {result.failures} failures"
        )
    return EXIT_CHECKS_FAILED if any(result.failures for result in results) else 0


def audit(spark: SparkSession, settings: Settings) -> None:
    """Publish the findings of the checks that only inform: categories, ranges, outages and contradictory scans."""
    tables = require_populated_store(settings.open_store(spark)).read_stored_tables()
    findings = {
        "unknown_categories": unknown_categories(tables),
        "implausible_values": implausible_values(tables, settings.value_ranges),
        "status_history_gaps": status_history_gaps(tables["delivery_status"]),
        "lifecycle_violations": check_shipment_lifecycle(
            tables["delivery_status"], tables["shipment_metadata"]
        ),
    }
    for name, rows in findings.items():
        print(
            f"{name}: {settings.open_reports(spark).publish(name, rows).count()} findings"
        )


def refresh(spark: SparkSession, settings: Settings, reports: str) -> int:
    """Check the stored tables and, if they pass, publish one set of reports."""
    job = refresh_operational if reports == "operational" else refresh_historical
    outcome = job(
        require_populated_store(settings.open_store(spark)),
        settings.open_reports(spark),
        settings.views(),
    )
    return EXIT_CHECKS_FAILED if outcome.failures else 0


def run_all(spark: SparkSession, settings: Settings) -> int:
    """Ingest what has arrived, check the tables and publish all reports."""
    return EXIT_CHECKS_FAILED if run_message_pipeline(spark, settings).failures else 0


def export(spark: SparkSession, settings: Settings, file_format: str) -> None:
    """Write the stored tables and all reports to the export zone, and list the folders to hand over."""
    root = settings.zone("export")
    for zone, datasets in export_zones(
        require_populated_store(settings.open_store(spark)), root, file_format
    ).items():
        for name in datasets:
            print(f"{root}/{zone}/{name}")


def backfill(
    spark: SparkSession, settings: Settings, days: tuple[date, date] | None
) -> None:
    """Add to the stored tables what only the raw archive has."""
    backfill_from_archive(
        read_archive(spark, settings, days).toDF("payload"), settings.open_store(spark)
    )


def repair(spark: SparkSession, settings: Settings) -> None:
    """Remove null and repeated keys from customers and shipments."""
    repair_keyed_tables(require_populated_store(settings.open_folder_store(spark)))


def compact(spark: SparkSession, settings: Settings) -> None:
    """Rewrite the status history without replayed rows."""
    compact_status_history(require_populated_store(settings.open_folder_store(spark)))


def merge_files(spark: SparkSession, settings: Settings) -> None:
    """Gather the small files of recent batches, and list the folders that are no longer read."""
    store = settings.open_folder_store(spark)
    for name in STORED_TABLES:
        store.table(name).merge_appends()
    monitors = Folder(spark, settings.zone("monitors"))
    others = [TableStore(spark, monitors.child(name)) for name in monitors.names()]
    for tables in (store, settings.open_reports(spark), *others):
        for name in tables.names():
            for path in tables.table(name).superseded_paths():
                print(path)


def summarise(spark: SparkSession, settings: Settings) -> None:
    """Rebuild the table with one row per shipment."""
    write_shipment_summary(require_populated_store(settings.open_folder_store(spark)))


def analyse(spark: SparkSession, settings: Settings, name: str) -> None:
    """Publish one analysis beside the reports. The quality gate does not apply to it."""
    tables = require_populated_store(settings.open_store(spark)).read_stored_tables()
    publish_reports(tables, settings.open_reports(spark), [ANALYSES[name]])


def train(spark: SparkSession, settings: Settings, name: str, model: str) -> None:
    """Train one model on all shipments whose outcome is known, and save it."""
    train_model(
        name,
        require_populated_store(settings.open_store(spark)).read_stored_tables(),
        model,
    )


def score(
    spark: SparkSession, settings: Settings, name: str, model: str, since: date
) -> None:
    """Publish a saved model's predictions for recent orders beside the reports."""
    predictions = score_bookings(
        name,
        require_populated_store(settings.open_store(spark)).read_stored_tables(),
        model,
        since,
    )
    settings.open_reports(spark).publish(f"predicted_{name}", predictions)


def churn(spark: SparkSession, settings: Settings, model: str, quarter: date) -> None:
    """Publish each customer's chance of booking nothing in a quarter. The model is trained first if it is missing."""
    tables = require_populated_store(settings.open_store(spark)).read_stored_tables()
    inputs = tables["customers"], materialize(
        get_customer_bookings(tables["shipments"], tables["shipment_metadata"])
    )
    saved = (
        PipelineModel.load(model)
        if Folder(spark, model).exists()
        else train_churn_model(*inputs, quarter, model)
    )
    settings.open_reports(spark).publish(
        "predicted_churn", score_churn(saved, *inputs, quarter).drop("churned")
    )


def monitor(spark: SparkSession, settings: Settings, name: str) -> None:
    """Keep one live result up to date from the topic."""
    kind = MONITORS[name]
    folder = f"{settings.zone('monitors')}/{name}"
    job = (
        kind(spark, folder, settings.open_store(spark))
        if kind.reads_store
        else kind(spark, folder)
    )
    await_all([job.start(settings.require_topic(), settings.load_trigger)])


def sql(spark: SparkSession, settings: Settings, statement: str, show: int) -> None:
    """Run Spark SQL, with the stored tables and all reports as views."""
    register_views(
        require_populated_store(settings.open_store(spark)).read_stored_tables()
    )
    spark.sql(statement).show(show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="freightloom", description="Shipment analytics on Spark."
    )
    parser.add_argument(
        "--settings", required=True, help="a JSON file that describes the deployment"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable[..., int | None]) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        return command

    for job in (ingest, check, audit, run_all, repair, compact, merge_files, summarise):
        add(job)
    add(refresh).add_argument("reports", choices=["operational", "historical"])
    add(monitor).add_argument("name", choices=list(MONITORS))
    add(backfill).add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    add(analyse).add_argument("name", choices=list(ANALYSES))
    add(export).add_argument(
        "--file-format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    load_commands = (add(load), add(load_and_publish))
    send_command = add(send)
    for command in (*load_commands, send_command, add(upsert_customers)):
        command.add_argument("events", help="the path of the events")
    for command in load_commands:
        command.add_argument("--label", required=True, help="a name for this batch")
    send_command.add_argument(
        "--folder", help="write text files with one message per line here"
    )
    train_command = add(train)
    score_command = add(score)
    for command in (train_command, score_command):
        command.add_argument("name", choices=list(MODELS))
        command.add_argument(
            "--model", required=True, help="the path of the saved model"
        )
    score_command.add_argument(
        "--since", type=date.fromisoformat, required=True, help="the first order day"
    )
    churn_command = add(churn)
    churn_command.add_argument(
        "--model", required=True, help="the path of the saved model"
    )
    churn_command.add_argument(
        "--quarter",
        type=date.fromisoformat,
        required=True,
        help="the quarter's first day",
    )
    sql_command = add(sql)
    sql_command.add_argument("statement")
    sql_command.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("freightloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"freightloom {job.__name__}").config(
        map=RECOMMENDED_SETTINGS
    )
    try:
        settings = Settings.from_file(arguments.pop("settings"))
        return job(builder.getOrCreate(), settings, **arguments) or 0
    except SettingsError as error:
        parser.error(str(error))


def _read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT).parquet(path)
