"""The monthly update of the dashboard: new exports into the stored lines, then a new publication.

The dashboard has two stores. ``store`` holds the lines of all merged exports,
``report`` the published layers. What connects them is the list of exports in
every publication: the dashboard shows the newest sealed publication and, of the
stored lines, those of its exports. So an update that stops anywhere changes
nothing that a reader sees, and the next one goes on where it stopped. An update
that finds nothing new publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.functions.missing import LINE_COLUMNS, clean_lines
from tradelens.plans.publish import latest_publication, publish_layers
from tradelens.plans.refresh import primary_workbooks
from tradelens.plans.upsert import ExportStore
from tradelens.session import stored
from tradelens.sources.xlsx import decode_workbooks, quarantine, workbook_rows

MERGED_SCHEMA = "export_id bigint"
REFUSED_SCHEMA = "export_id bigint, file_name string, reason string"


class Dashboard:
    """The stored lines and published layers under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.report = f"{path.rstrip('/')}/report"
        self.store = ExportStore(spark, f"{path.rstrip('/')}/store")

    def _published(self, name: str, schema: str) -> DataFrame:
        """A list that came with the current publication; empty before the first one."""
        current = latest_publication(self.spark, self.report)
        return self.spark.read.schema(schema).json(f"{current}/{name}") if current else self.spark.createDataFrame([], schema)

    def lines(self, exports: DataFrame) -> DataFrame:
        """The lines that the current publication shows."""
        shown = self._published("exports", MERGED_SCHEMA)
        return self.store.current(exports.join(shown, "export_id", "left_semi"))

    def merge(self, lines: DataFrame, exports: DataFrame, workbooks: DataFrame) -> DataFrame:
        """Store the lines of primary exports that are new; return the refused workbooks.

        Sheet rows that occur more than once are stored once. An export is new
        until lines of it are stored, so a corrected workbook replaces a refused one.
        """
        merged = self.store.merged()
        pending = exports.where("role = 'primary'").join(merged, "export_id", "left_anti").select("export_id", "role")
        decoded = stored(decode_workbooks(primary_workbooks(workbooks, pending)), "decoded-workbooks")
        arrived = lines.join(pending, "export_id", "left_semi").select(*LINE_COLUMNS).unionByName(workbook_rows(decoded).select(*LINE_COLUMNS))
        self.store.merge(clean_lines(arrived).dropDuplicates(["export_id", "row_no"]), pending, empty=False)
        return quarantine(decoded)

    def publish(self, exports: DataFrame, refused: DataFrame) -> bool:
        """Publish the layers of all stored lines, unless the current publication has the same exports and refusals."""
        merged = self.store.merged().select("export_id")
        lists = {"exports": (merged, MERGED_SCHEMA), "refused": (refused, REFUSED_SCHEMA)}
        changes = [now.exceptAll(before).unionByName(before.exceptAll(now)) for name, (now, schema) in lists.items()
                   for before in [self._published(name, schema)]]
        if latest_publication(self.spark, self.report) and all(change.isEmpty() for change in changes):
            return False
        publish_layers(self.store.current(exports), self.report, beside={name: now for name, (now, _) in lists.items()})
        return True


def dashboard_update(lines: DataFrame, exports: DataFrame, workbooks: DataFrame, path: str) -> DataFrame:
    """Bring new exports into the dashboard under ``path`` and return the lines that it then shows.

    ``lines`` are those loaded already, ``workbooks`` the files still to be read.
    Of months that several primary exports cover, the newest one's lines count.
    """
    dashboard = Dashboard(lines.sparkSession, path)
    dashboard.publish(exports, dashboard.merge(lines, exports, workbooks))
    return dashboard.lines(exports)
