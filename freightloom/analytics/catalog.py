"""Registry of analyses that read only stored tables, keyed by name so they can be published as reports."""

from freightloom.analytics import customers, network, performance, revenue, tracking
from freightloom.reports.catalog import Report

ANALYSES = {
    analysis.__name__: Report(analysis)
    for analysis in (
        tracking.latest_shipment_status,
        tracking.shipment_status_periods,
        tracking.status_transitions,
        tracking.overdue_shipments,
        tracking.daily_open_backlog,
        tracking.estimate_revisions,
        tracking.cold_chain_exposure,
        tracking.order_fulfilment,
        performance.lane_performance,
        performance.agent_scorecard,
        performance.warehouse_lead_times,
        performance.warehouse_volume_spikes,
        performance.delivery_time_quantiles,
        revenue.profit_cube,
        revenue.monthly_revenue_growth,
        revenue.revenue_concentration,
        customers.customer_cohort_retention,
        customers.customer_rfm_scores,
        customers.customer_identity_clusters,
        network.hub_importance,
        network.fastest_routes,
        network.delay_hotspots,
    )
}
