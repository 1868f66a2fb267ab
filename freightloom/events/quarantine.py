"""Quarantine messages that are malformed or missing required ids.

The parser rejects nothing, so a malformed message would reach the store with null keys, fail the not-null
checks and block every report refresh until the tables are repaired manually.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from freightloom.events.parsing import with_event_fields
from freightloom.functions.payloads import is_blank, payload_text
from freightloom.schema import EVENT, MESSAGE, STRING, build_struct
from freightloom.session import cached, run_concurrently
from freightloom.sources.folder_table import FolderTable

REQUIRED_IDS = ("shipment_id", "customer_id")

REJECTED_SCHEMA = StructType([*MESSAGE, *build_struct(reason=STRING)])
ACCEPTED_SCHEMA = StructType([MESSAGE["msg_offset"], MESSAGE["received_at"], *EVENT])


def validate_messages(
    messages: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Parse the messages and add ``reason``, the first failed validation rule, or null if the message is valid.

    Only rejected rows keep their ``payload``, which halves the data a caller has to cache.
    """
    parsed = with_event_fields(
        messages, None if fields is None else {*fields, *REQUIRED_IDS}
    )
    parse_error = when(is_blank(payload_text(col("payload"))), "empty").otherwise(
        "malformed"
    )
    reason = when(~col("is_object"), parse_error)
    for name in REQUIRED_IDS:
        reason = reason.when(col(name).isNull() | (col(name) == ""), f"no_{name}")
    validated = parsed.withColumn("reason", reason).drop("is_object")
    return validated.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason", "payload")


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").select(*REJECTED_SCHEMA.names)


def quarantine_messages(
    messages: DataFrame,
    quarantine_table: FolderTable,
    events_table: FolderTable,
    label: str | None = None,
) -> None:
    """Append raw rejected messages with their reason to ``quarantine_table``, and valid events to ``events_table``."""
    with cached(validate_messages(messages)) as validated:
        run_concurrently(
            messages.sparkSession,
            [
                lambda: quarantine_table.append(
                    get_rejected_messages(validated), label
                ),
                lambda: events_table.append(accepted(validated), label),
            ],
        )
