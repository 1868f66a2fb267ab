"""Track changes to customer attributes, which the insert-only load never updates after the first event."""

from pyspark.sql import DataFrame

from freightloom.events.cleaning import clean_messages
from freightloom.operators.dedup import deduplicate_by_key
from freightloom.operators.joins import salted_join
from freightloom.operators.runs import collapse_consecutive_runs
from freightloom.operators.skew import HotKeys
from freightloom.operators.sliced_window import OrderedWindow, apply_ordered_window
from freightloom.schema import CUSTOMERS
from freightloom.sources.scratch import materialize
from freightloom.sources.store import TableStore

TRACKED_DETAILS = ("email", "phone", "customer_type", "customer_region")
HISTORY_TABLE = "customer_history"


def upsert_customer_profiles(events: DataFrame, store: TableStore) -> DataFrame:
    """Upsert cleaned ``events`` into ``customers``, replacing each id's existing rows with its latest record.

    Returns the merged table with a ``change_kind`` for each row: inserted, replaced or untouched.
    """
    customers = store.table(CUSTOMERS.name)
    snapshot = customers.snapshot()
    latest_first = ["last_updated DESC", *CUSTOMERS.value_columns]
    latest = deduplicate_by_key(
        events.filter("customer_id IS NOT NULL"), ["customer_id"], latest_first
    )
    existing_keys = (
        snapshot.rows.select("customer_id")
        .distinct()
        .selectExpr("*", "'replaced' AS change_kind")
    )
    changes = materialize(
        latest.select(*CUSTOMERS.columns)
        .join(existing_keys, "customer_id", "left")
        .fillna({"change_kind": "inserted"})
    )
    hot_keys = HotKeys.find(snapshot.rows, "customer_id")

    def with_change_kind(df: DataFrame) -> DataFrame:
        change_kinds = changes.select("customer_id", "change_kind")
        joined = salted_join(
            df, change_kinds, "customer_id", hot_keys, spread_by="email", how="left"
        )
        return joined.fillna({"change_kind": "untouched"})

    untouched = with_change_kind(snapshot.rows).filter("change_kind = 'untouched'")
    customers.replace(untouched.unionByName(changes), instead_of=snapshot)
    return with_change_kind(customers.read())


def customer_change_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the tracked customer attributes, with each version valid until the next change.

    Messages are ordered by event time, so late arrivals are sequenced correctly. When timestamps tie, the
    message with the highest offset is kept.
    """

    def build_versions(updates: DataFrame, window: OrderedWindow) -> DataFrame:
        deduplicated = deduplicate_by_key(
            updates, ["customer_id", "last_updated"], ["msg_offset DESC"]
        )
        return collapse_consecutive_runs(deduplicated, window, TRACKED_DETAILS)

    # The updates are read several times, so materialize the few required columns to avoid reparsing.
    parsed = clean_messages(
        messages.select("msg_offset", "payload"),
        ["customer_id", "last_updated", *TRACKED_DETAILS],
    )
    valid_updates = materialize(
        parsed.filter("customer_id IS NOT NULL AND last_updated IS NOT NULL")
    )
    return apply_ordered_window(
        valid_updates, ["customer_id"], ["last_updated"], build_versions
    ).selectExpr(
        "customer_id",
        "int(run_no) AS version_no",
        *TRACKED_DETAILS,
        "run_start AS valid_from",
        "run_end AS valid_to"
    )


def write_customer_history(messages: DataFrame, store: TableStore) -> DataFrame:
    """Rebuild the store's history table from the messages and return it."""
    return store.publish(HISTORY_TABLE, customer_change_history(messages))
