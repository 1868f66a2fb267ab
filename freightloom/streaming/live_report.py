"""Incremental refresh of the monthly revenue and cost report as batches are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from freightloom.loading.loads import Batch
from freightloom.reports.historical import aggregate_monthly_orders
from freightloom.schema import DOUBLE, SHIPMENT_METADATA, SHIPMENTS, build_struct
from freightloom.sources.live_tables import TotalsTable
from freightloom.sources.store import TableStore


class LiveRevenueReport:
    """Maintains ``monthly_revenue_cost`` incrementally instead of recomputing it for each batch.

    The report aggregates a join of shipments and metadata, and both tables are append-only. A batch's delta is
    therefore its new shipments joined to all metadata, plus existing shipments joined to its new metadata.
    A repair deletes rows, so rebuild the report under a new ``path`` afterwards.
    """

    def __init__(self, store: TableStore, path: str):
        self._shipments = store.table(SHIPMENTS.name)
        self._metadata = store.table(SHIPMENT_METADATA.name)
        schema = build_struct(
            month=IntegerType(), total_revenue=DOUBLE, total_cost=DOUBLE
        )
        self._report = TotalsTable(store.spark, path, schema, ["month"])

    def publish_start(self, without: str | None = None) -> None:
        """Initialize the report from stored rows if it does not exist, excluding the pending batch ``without``."""
        if not self._report.exists():
            self._report.add(
                _compute_monthly_totals(
                    self._shipments.read(without), self._metadata.read(without)
                ),
                "start",
            )

    def update(self, batch: Batch) -> None:
        """Add a newly loaded batch to the report. This operation is idempotent."""
        self.publish_start(without=batch.label)
        existing_shipments = batch.narrow(
            self._shipments.read(without=batch.label), "shipment_id"
        )
        all_metadata = batch.narrow(self._metadata.read(), "shipment_id")
        increments = _compute_monthly_totals(
            self._shipments.read_load(batch.label), all_metadata
        ).union(
            _compute_monthly_totals(
                existing_shipments, self._metadata.read_load(batch.label)
            )
        )
        self._report.add(increments, batch.label)

    def read(self) -> DataFrame:
        return self._report.read()


def _compute_monthly_totals(
    shipments: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    monthly = aggregate_monthly_orders(shipments, shipment_metadata, by=())
    return monthly.selectExpr("month", "revenue AS total_revenue", "cost AS total_cost")
