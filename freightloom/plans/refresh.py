"""Publish reports, gated on data quality checks."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from freightloom.quality.checks import build_quality_report
from freightloom.reports.catalog import (
    HISTORICAL,
    OPERATIONAL,
    VIEW_CHOICES,
    Report,
    with_shared_inputs,
)
from freightloom.reports.store import ReportStore
from freightloom.session import run_concurrently
from freightloom.sources.store import Store, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh."""

    failed_checks: Mapping[str, int]
    """The failure count of each failed check, keyed by ``table.column.check``."""
    published: Mapping[str, DataFrame]
    """The published reports, read back from the target store. Empty if any check failed."""

    @property
    def failures(self) -> int:
        return sum(self.failed_checks.values())


def refresh(
    store: Store, target: Store, reports: Sequence[Report], views: str = "large"
) -> RefreshResult:
    """Run every gating check on the stored tables and, only if all pass, publish ``reports`` to ``target``.

    In a folder store, checks and materialized reports read the same snapshot even while ingestion keeps appending.
    Each materialized report replaces its previous version once fully written. A blocked refresh leaves all
    materialized reports and views unchanged.

    When publishing from a folder store to a ``ReportStore``, ``views`` selects which reports become views instead of
    being materialized: ``all``, ``none``, or ``large``, which avoids writing any output that grows with the history.
    """
    tables = store.read_stored_tables()
    failed_checks = {
        f"{check.table_name}.{check.column_name}.{check.check_name}": check.failures
        for check in build_quality_report(tables).collect()
        if check.failures
    }
    if failed_checks:
        log.warning("The refresh is blocked by failed checks: %s", failed_checks)
        return RefreshResult(failed_checks, {})
    if not isinstance(target, ReportStore):
        return RefreshResult({}, publish_reports(tables, target, reports))

    view_reports = [
        report
        for report in reports
        if isinstance(store, TableStore) and VIEW_CHOICES[views](report)
    ]
    published = publish_reports(
        tables, target, [report for report in reports if report not in view_reports]
    )
    target.drop_views(published)
    if view_reports:
        target.define_views(view_reports, store)
        published |= target.read_reports(report.name for report in view_reports)
    return RefreshResult(
        {}, {report.name: published[report.name] for report in reports}
    )


def refresh_operational(
    store: Store, target: Store, views: str = "large"
) -> RefreshResult:
    return refresh(store, target, OPERATIONAL, views)


def refresh_historical(
    store: Store, target: Store, views: str = "large"
) -> RefreshResult:
    return refresh(store, target, HISTORICAL, views)


def publish_reports(
    tables: Mapping[str, DataFrame], target: Store, reports: Sequence[Report]
) -> dict[str, DataFrame]:
    """Write the reports concurrently, without quality checks, and read them back.

    The tables are not cached: each report scans only the few columns it needs, which is cheaper than caching them all.
    """
    inputs = with_shared_inputs(tables, reports)

    def publish(report: Report) -> tuple[str, DataFrame]:
        return report.name, target.publish(report.name, report.build(inputs))

    return dict(
        run_concurrently(target.spark, [partial(publish, report) for report in reports])
    )
