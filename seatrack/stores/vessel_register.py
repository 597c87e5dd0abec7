"""Maintain one current record per vessel from partial, duplicate and late-arriving static messages."""

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.clock import utc_date
from seatrack.functions.names import NAME_PLACEHOLDERS, null_if_placeholder
from seatrack.functions.sql import exprs
from seatrack.operators.identity import filter_valid_messages
from seatrack.sources.scratch import materialize, scratch_scope
from seatrack.stores.store import Store, Table, collect_distinct_dates

_NULL_PLACEHOLDERS = (*NAME_PLACEHOLDERS, "undefined")

# Maps each field to its SQL type and value expression, which is null if the message does not provide the field.
_FIELDS = {
    "ship_name": ("STRING", null_if_placeholder("trim(ship_name)", _NULL_PLACEHOLDERS)),
    "call_sign": ("STRING", null_if_placeholder("trim(call_sign)", _NULL_PLACEHOLDERS)),
    "ship_type": (
        "STRING",
        null_if_placeholder("lower(trim(ship_type))", _NULL_PLACEHOLDERS),
    ),
    "length_m": ("INT", "IF(length_m > 0, length_m, NULL)"),
    "width_m": ("INT", "IF(width_m > 0, width_m, NULL)"),
}

# Each field is stored with its source message's timestamp and ID, so an older message cannot overwrite it.
_TIMESTAMPED_FIELDS = (
    f"{name} STRUCT<sent_at: TIMESTAMP, message_id: BIGINT, value: {sql_type}>"
    for name, (sql_type, _) in _FIELDS.items()
)
_VESSELS_TABLE = Table(
    "vessels",
    f"mmsi BIGINT, {', '.join(_TIMESTAMPED_FIELDS)}, last_sent_at TIMESTAMP, n_messages BIGINT",
)
# Processed message IDs. A duplicate has the same timestamp as the original, so only that month's partition is read.
_SEEN_MESSAGES_TABLE = Table(
    "seen_messages", "message_id BIGINT, sent_month DATE", "sent_month"
)


class VesselRegister:
    """A register holding the latest non-null value of each field per vessel, ordered by ``sent_at``."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._store = Store(spark, store_dir)

    def vessels(self) -> DataFrame:
        return _flatten_records(self._store.read(_VESSELS_TABLE))

    def load(self, delivery_no: int, messages_df: DataFrame) -> None:
        """Upsert a delivery of static messages, ignoring messages already processed in any delivery."""
        label = f"delivery {delivery_no}"
        if label in self._store.labels:
            return
        with scratch_scope(), self._store.commit(label) as changes:
            incoming_df = materialize(_to_timestamped_records(messages_df))
            seen_df = self._store.read(
                _SEEN_MESSAGES_TABLE, collect_distinct_dates(incoming_df, "sent_month")
            )
            new_df = incoming_df.join(seen_df, "message_id", "left_anti")
            changes.append(_SEEN_MESSAGES_TABLE, new_df)
            records_df = self._store.read(_VESSELS_TABLE).unionByName(
                new_df.drop("message_id", "sent_month")
            )
            changes.replace(_VESSELS_TABLE, _merged(records_df))


def build_register(messages_df: DataFrame) -> DataFrame:
    """Build the vessel register from all of ``messages_df`` without persisting it."""
    return _flatten_records(_merged(_to_timestamped_records(messages_df)))


def _to_timestamped_records(messages_df: DataFrame) -> DataFrame:
    """Convert each distinct valid message to a vessel record with timestamped fields."""
    field_exprs = (
        f"IF({value_expr} IS NULL, NULL, struct(sent_at, message_id, {value_expr} AS value)) AS {name}"
        for name, (_, value_expr) in _FIELDS.items()
    )
    return (
        filter_valid_messages(messages_df)
        .drop("received_at")
        .distinct()
        .selectExpr(
            "message_id",
            f"trunc({utc_date('sent_at')}, 'month') AS sent_month",
            "mmsi",
            *field_exprs,
            "sent_at AS last_sent_at",
            "1L AS n_messages",
        )
    )


def _merged(records_df: DataFrame) -> DataFrame:
    latest_exprs = (f"max({name}) AS {name}" for name in (*_FIELDS, "last_sent_at"))
    return records_df.groupBy("mmsi").agg(
        *exprs(*latest_exprs, "sum(n_messages) AS n_messages")
    )


def _flatten_records(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "mmsi",
        *(f"{name}.value AS {name}" for name in _FIELDS),
        "last_sent_at",
        "n_messages",
    )
