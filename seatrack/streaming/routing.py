"""Validate live reports and route them to the accepted or quarantine output."""

from pyspark.sql import DataFrame

from seatrack.sources.reports import FIELD_SCHEMA
from seatrack.streaming.feed import IS_ACCEPTED, route
from seatrack.streaming.job import AppendJob


class ReportRouting(AppendJob):
    """Accepts valid reports and quarantines the rest, with ``route`` as the reason.

    Both outputs are partitions of a single sink, so each report is written to exactly one of them.
    """

    schema = f"record_id BIGINT, received_at TIMESTAMP, {FIELD_SCHEMA}, route STRING, outlet STRING"
    partition_by = ("outlet",)

    def transform(self, source: DataFrame) -> DataFrame:
        reports = route(source, self.settings, "cog").filter("route IS NOT NULL")
        return reports.selectExpr(
            "*", f"IF({IS_ACCEPTED}, 'accepted', 'quarantine') AS outlet"
        )

    def accepted(self) -> DataFrame:
        return self.result().filter("outlet = 'accepted'").drop("outlet", "route")

    def quarantine(self) -> DataFrame:
        return self.result().filter("outlet = 'quarantine'").drop("outlet")
