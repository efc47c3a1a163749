"""Risk analysis: suspected account takeovers, linked customers, and transfers from frozen accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    explode,
    expr,
    length,
    lit,
    replace,
    when,
)

from ledgerfold.banking.feeds import CUSTOMERS
from ledgerfold.operators import cdc, graph
from ledgerfold.operators.combine import join_dimension, union_by_name
from ledgerfold.operators.timeline import (
    RunningAggregate,
    Timeline,
    apply_over_timelines,
)
from ledgerfold.scratch import materialize

_TRANSFER_PREFIX = "Transfer to "
_MIN_PHONE_DIGITS = 7


def find_outflows_after_contact_change(
    customer_changes: DataFrame,
    analytics: DataFrame,
    window_hours: int = 72,
    min_amount: int = 500,
) -> DataFrame:
    """Find email or phone changes followed by customer outflows totalling at least `min_amount` within `window_hours`.

    Joining each change to each of the customer's outflows would explode the row count for high-volume customers.
    Instead, outflows are the difference between the customer's running totals at the end and start of the window.
    """
    window_bounds = (
        cdc.add_before_images(customer_changes, CUSTOMERS.spec, ["email", "phone"])
        .filter("NOT (email <=> previous_email AND phone <=> previous_phone)")
        .selectExpr(
            "customer_id",
            "op_ts AS changed_at",
            f"stack(2, -1, op_ts, 1, timestamp_micros(unix_micros(op_ts) + {window_hours * 3_600_000_000})) AS (side, at)",
        )
    )
    outflows = analytics.filter(
        "transaction_type IN ('WITHDRAWAL', 'TRANSFER') AND amount > 0 AND transaction_date IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "transaction_date AS at",
        "transaction_date",
        "amount",
        "1 AS payments",
    )

    def aggregate_outflows(events: DataFrame, timeline: Timeline) -> DataFrame:
        running_totals = timeline.running(
            events,
            payments_before=RunningAggregate("sum", "payments", strict=True),
            amount_before=RunningAggregate("sum", "amount", strict=True),
            next_outflow=RunningAggregate("min", "transaction_date", backward=True),
        )
        return (
            running_totals.filter("side IS NOT NULL")
            .groupBy("customer_id", "changed_at")
            .agg(
                expr("sum(side * payments_before) AS outflow_count"),
                expr(
                    "cast(sum(side * amount_before) AS decimal(25, 2)) AS outflow_amount"
                ),
                expr("min(next_outflow) AS first_outflow_at"),
            )
        )

    events = materialize(union_by_name([window_bounds, outflows]), "contact-events")
    window_totals = apply_over_timelines(
        events, ["customer_id"], "at", aggregate_outflows
    )
    return window_totals.filter(f"outflow_count > 0 AND outflow_amount >= {min_amount}")


def find_identity_clusters(customer_changes: DataFrame) -> DataFrame:
    """Cluster customers that are linked, directly or transitively, by a current or past email or phone number.

    Customers sharing a value are linked only to the one with the lowest ID. This gives the same connected
    components as linking every pair, with one edge per customer instead of one per pair.
    """
    contact_changes = cdc.prune_columns(
        customer_changes, CUSTOMERS.spec, ["email", "phone"]
    )
    versions = cdc.drop_deletes(
        cdc.deduplicate_changes(contact_changes, CUSTOMERS.spec)
    )
    # Cleaned phone numbers contain only digits and spaces, while emails contain an @, so the two never collide.
    phone = replace("phone", lit(" "))
    contact_values = array_compact(
        array("email", when(length(phone) >= _MIN_PHONE_DIGITS, phone))
    )
    contacts = materialize(
        versions.select(
            "customer_id", explode(contact_values).alias("contact")
        ).distinct(),
        "contacts",
    )
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("target"), count("*").alias("users")
    )
    edges = join_dimension(
        contacts, contact_stats.filter("users > 1"), "contact"
    ).selectExpr("customer_id AS source", "target")

    components = graph.connected_components(edges)
    with_cluster_size = join_dimension(
        components,
        components.groupBy("component").agg(count("*").alias("members")),
        "component",
    )
    return (
        contacts.selectExpr("customer_id AS node")
        .distinct()
        .join(with_cluster_size, "node", "left")
        .selectExpr(
            "node AS customer_id",
            "coalesce(component, node) AS cluster_id",
            "coalesce(members, 1) AS cluster_size",
        )
    )


def trace_transfers_from_frozen_accounts(
    accounts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return every account reachable by transfers from a frozen account, with the minimum `hops` and nearest origin.

    A transfer targets an account number, so it reaches all accounts with that number at once. Using
    account numbers as graph nodes therefore avoids edge fan-out when a number is shared. Only frozen
    accounts get their own nodes, since a freeze does not implicate other accounts with the same number.
    """
    node_expr = "if(frozen, concat('id ', account_id), concat('number ', account_number)) AS node"
    accounts = materialize(
        accounts.selectExpr("account_id", "status <=> 'FROZEN' AS frozen", node_expr),
        "accounts",
    )
    transfers = ledger.filter(
        f"transaction_type = 'TRANSFER' AND amount > 0 AND startswith(description, '{_TRANSFER_PREFIX}')"
    ).selectExpr(
        "account_id",
        f"concat('number ', substr(description, {len(_TRANSFER_PREFIX) + 1})) AS target",
    )
    reachable_nodes = graph.shortest_paths(
        edges=join_dimension(transfers, accounts, "account_id").selectExpr(
            "node AS source", "target"
        ),
        starts=accounts.filter("frozen").selectExpr("node", "account_id AS origin"),
    )
    return join_dimension(accounts, reachable_nodes, "node").selectExpr(
        "account_id", "hops", "origin AS origin_account_id"
    )
