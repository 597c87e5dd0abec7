"""A deduplicated archive of typed reports, partitioned by report date."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.clock import utc_date
from seatrack.functions.sql import exprs
from seatrack.sources.reports import FIELD_SCHEMA, REPORT_FIELDS
from seatrack.sources.scratch import materialize, scratch_scope
from seatrack.stores.store import Store, Table, collect_distinct_dates

_TYPED_REPORT_SCHEMA = f"record_id BIGINT, received_at TIMESTAMP, {FIELD_SCHEMA}"
_REPORTS_TABLE = Table(
    "reports",
    f"{_TYPED_REPORT_SCHEMA}, n_copies BIGINT, last_received_at TIMESTAMP, report_date DATE",
    "report_date",
)
_QUARANTINE_TABLE = Table("quarantine", _TYPED_REPORT_SCHEMA)

_HAS_REQUIRED_KEYS = "ts IS NOT NULL AND mmsi IS NOT NULL"

# An (mmsi, ts) key is considered skewed if it has more than this many rows in a sample of this fraction.
_FLOOD_SAMPLED_ROWS = 50
_FLOOD_SAMPLE_SHARE = 1e-4


class ReportArchive:
    """An archive that deduplicates on all report fields, keeping the ``record_id`` of the earliest received row."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._store = Store(spark, store_dir)

    def reports(self) -> DataFrame:
        return self._store.read(_REPORTS_TABLE)

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for a null timestamp or MMSI."""
        return self._store.read(_QUARANTINE_TABLE)

    def load(self, delivery_no: int, reports_df: DataFrame) -> None:
        """Merge a delivery of typed reports, rewriting only its date partitions. No-op if it is already loaded."""
        label = f"delivery {delivery_no}"
        if label in self._store.labels:
            return
        with scratch_scope(), self._store.commit(label) as changes:
            incoming_df = materialize(reports_df)
            valid_df = incoming_df.filter(_HAS_REQUIRED_KEYS).selectExpr(
                "*",
                "1L AS n_copies",
                "received_at AS last_received_at",
                f"{utc_date('ts')} AS report_date",
            )
            dates = collect_distinct_dates(valid_df, "report_date")
            # One shuffle co-locates duplicates, limits the files per date and spreads skewed dates across tasks.
            combined_df = self._store.read(_REPORTS_TABLE, dates).unionByName(
                _preaggregate_if_skewed(valid_df)
            )
            merged_df = _merge_duplicates(
                combined_df.repartitionByRange("report_date", "mmsi", "ts")
            )
            changes.replace(_REPORTS_TABLE, merged_df, dates, in_ranges=True)
            changes.append(
                _QUARANTINE_TABLE, incoming_df.filter(f"NOT ({_HAS_REQUIRED_KEYS})")
            )


def _preaggregate_if_skewed(df: DataFrame) -> DataFrame:
    """Pre-aggregate duplicates if any (mmsi, ts) key has too many rows for a single task."""
    counts_df = df.sample(_FLOOD_SAMPLE_SHARE, seed=0).groupBy("mmsi", "ts").count()
    return (
        df
        if counts_df.filter(f"count > {_FLOOD_SAMPLED_ROWS}").isEmpty()
        else materialize(_merge_duplicates(df))
    )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Aggregate duplicate reports into one row. Grouping treats null as equal to null, NaN to NaN and -0 to 0."""
    return (
        df.groupBy("report_date", *REPORT_FIELDS)
        .agg(
            *exprs(
                "min(struct(received_at, record_id)) AS earliest",
                "sum(n_copies) AS n_copies",
                "max(last_received_at) AS last_received_at",
            )
        )
        .selectExpr("* EXCEPT (earliest)", "earliest.*")
    )
