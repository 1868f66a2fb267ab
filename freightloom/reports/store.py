"""Storage for reports, published as materialized tables or as persistent views over the live tables."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame

from freightloom.reports.catalog import ALL_REPORTS, Report, with_shared_inputs
from freightloom.sources.files import Folder
from freightloom.sources.store import TableStore

_REPORTS = {report.name: report for report in ALL_REPORTS}


class ReportStore(TableStore):
    """A table store that also supports persistent report views.

    A view stores no data. It maps a report name to a source store, so later readers can look it up by name and
    compute it from the current tables. All view definitions are kept in one small file. Each change writes a new
    version of that file, so updates are atomic for readers.
    """

    def define_views(self, reports: Iterable[Report], source: TableStore) -> None:
        """Define the reports as views over ``source``, shadowing any materialized tables. No-op if unchanged."""
        self._define(
            {
                **self._definitions(),
                **dict.fromkeys((report.name for report in reports), source.location()),
            }
        )

    def drop_views(self, names: Iterable[str]) -> None:
        """Drop the named views so that reads fall back to the materialized tables."""
        names_to_drop = set(names)
        self._define(
            {
                name: source
                for name, source in self._definitions().items()
                if name not in names_to_drop
            }
        )

    def read(self, name: str) -> DataFrame:
        return self.read_reports([name])[name]

    def read_reports(
        self, names: Iterable[str] | None = None, share_inputs: bool = False
    ) -> dict[str, DataFrame]:
        """Read the named tables and views (all by default). Views over the same store share one snapshot.

        Set ``share_inputs`` when consuming all returned reports. The join that several views roll up is then
        eagerly materialized in the reader's scratch space instead of being recomputed for each view. That result
        is never reused across calls.
        """
        names = list(self.names() if names is None else names)
        definitions = self._definitions()
        inputs_cache = {}
        report_dfs = {}
        for name in names:
            if name in definitions:
                source_key = json.dumps(definitions[name])
                if source_key not in inputs_cache:
                    tables = TableStore(
                        self.spark, **definitions[name]
                    ).read_stored_tables()
                    views = [
                        _REPORTS[other]
                        for other in names
                        if definitions.get(other) == definitions[name]
                    ]
                    inputs_cache[source_key] = (
                        with_shared_inputs(tables, views) if share_inputs else tables
                    )
                report_dfs[name] = _REPORTS[name].build(inputs_cache[source_key])
            else:
                report_dfs[name] = super().read(name)
        return report_dfs

    def names(self) -> list[str]:
        return sorted({*super().names(), *self._definitions()})

    def _versions(self) -> tuple[Folder, list[str]]:
        folder = Folder(self.spark, f"{self.root}/_views")
        return folder, sorted(name for name in folder.names() if name.endswith(".json"))

    def _definitions(self) -> dict[str, dict]:
        folder, versions = self._versions()
        return json.loads(folder.read_text(versions[-1])) if versions else {}

    def _define(self, definitions: dict[str, dict]) -> None:
        if definitions != self._definitions():
            folder, versions = self._versions()
            next_version = (
                int(versions[-1].removesuffix(".json")) + 1 if versions else 1
            )
            folder.write_text(
                f"{next_version:08d}.json", json.dumps(definitions, indent=2)
            )
