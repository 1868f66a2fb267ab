"""Report catalog, organized into operational and historical refresh groups."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from inspect import signature

from pyspark.sql import DataFrame

from freightloom.reports import historical, operational
from freightloom.schema import STORED_TABLES
from freightloom.sources.scratch import materialize

MONTHLY_ORDERS = "monthly_orders"


@dataclass(frozen=True)
class Report:
    """A report named after its function, whose parameter names resolve to stored tables or ``monthly_orders``."""

    function: Callable[..., DataFrame]
    is_large: bool = False
    """Whether the report has a row per shipment or event, making it as costly to materialize as the full history."""

    @property
    def name(self) -> str:
        return self.function.__name__

    @property
    def inputs(self) -> list[str]:
        return [
            name
            for name in signature(self.function).parameters
            if name in (*STORED_TABLES, MONTHLY_ORDERS)
        ]

    def build(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the report from ``tables``, keyed by name, reusing a precomputed ``monthly_orders`` if present."""
        return self.function(
            **{name: _resolve_input(tables, name) for name in self.inputs}
        )


OPERATIONAL = (
    Report(operational.total_shipments_by_shipment_type),
    Report(operational.shipments_by_priority_level),
    Report(operational.revenue_vs_cost_by_transport_mode),
    Report(operational.average_shipment_cost_by_priority),
    Report(operational.insurance_vs_penalty_costs),
    Report(operational.active_customers_by_region),
    Report(operational.customer_type_distribution),
    Report(operational.top_revenue_generating_customers),
    Report(operational.delivery_attempts_per_shipment, is_large=True),
    Report(operational.ontime_delivery_rate),
    Report(operational.reasons_for_delay),
    Report(operational.shipment_volume_over_time),
    Report(operational.vehicle_utilization),
    Report(operational.warehouse_utilization),
    Report(operational.current_status_of_active_shipments, is_large=True),
    Report(operational.delayed_shipments, is_large=True),
    Report(operational.distance_traveled, is_large=True),
)

HISTORICAL = (
    Report(historical.customer_acquisition_by_region),
    Report(historical.customer_retention_trends),
    Report(historical.monthly_revenue_cost),
    Report(historical.shipment_type_revenue),
    Report(historical.shipment_types_over_time),
    Report(historical.shipment_vol_by_season),
)

ALL_REPORTS = OPERATIONAL + HISTORICAL

# Predicates that select which reports a refresh publishes as views instead of materialized tables.
VIEW_CHOICES: Mapping[str, Callable[[Report], bool]] = {
    "none": lambda report: False,
    "large": lambda report: report.is_large,
    "all": lambda report: True,
}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register the stored tables and all reports as temporary views for use in ``spark.sql``."""
    for name, df in {
        **tables,
        **{report.name: report.build(tables) for report in ALL_REPORTS},
    }.items():
        df.createOrReplaceTempView(name)


def with_shared_inputs(
    tables: Mapping[str, DataFrame], reports: Sequence[Report]
) -> Mapping[str, DataFrame]:
    """Return ``tables``, adding a materialized ``monthly_orders`` if multiple ``reports`` depend on it."""
    if sum(MONTHLY_ORDERS in report.inputs for report in reports) < 2:
        return tables
    return {
        **tables,
        MONTHLY_ORDERS: materialize(_resolve_input(tables, MONTHLY_ORDERS)),
    }


def _resolve_input(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    if name == MONTHLY_ORDERS and name not in tables:
        return historical.aggregate_monthly_orders(
            tables["shipments"], tables["shipment_metadata"]
        )
    return tables[name]
