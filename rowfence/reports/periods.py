"""Compute the periods during which each reader had access to each workspace.

Grants are converted to +1 and -1 deltas in an identity's active grant count. A delta (`change`)
applies from `at` to `until`; a null in either column means that side is unbounded. Access lasts
while the running sum is positive. Deltas are merged into intervals per identity, expanded to group
members, and then merged again per reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, lit

from rowfence.access.policy import AccessPolicy
from rowfence.access.reach import expand_grants_to_readers
from rowfence.functions.ids import WORKSPACE_KEY, bigint_sql
from rowfence.jobs.custom_mapping import IS_ADD, IS_REMOVE
from rowfence.operators.joins import Lookup
from rowfence.operators.materialize import checkpointed, written
from rowfence.sources.assignments import GRANT_KEYS, entries, usable_polls


def access_periods(
    initial_policy: AccessPolicy, responses: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return (reader_name, workspace_id, valid_from, valid_to) for each continuous access period.

    Starts from the grants in `initial_policy` and applies the usable polls and the edits.
    `valid_from` is null for initial access; `valid_to` is exclusive, and null for ongoing access.
    """
    account_deltas = _account_changes(initial_policy.account_mapping, responses)
    custom_deltas = _custom_changes(initial_policy.custom_mapping, edits)
    identity_periods, _ = written(
        _merge_access_intervals(
            account_deltas.union(custom_deltas).dropna(subset=GRANT_KEYS),
            "identity_name",
        )
    )
    memberships, _ = checkpointed(initial_policy.reader_memberships())
    reader_periods = _merge_access_intervals(
        expand_grants_to_readers(initial_policy, identity_periods, memberships),
        "reader_name",
    )
    return reader_periods.selectExpr(
        "reader_name", WORKSPACE_KEY, "at AS valid_from", "until AS valid_to"
    )


def _account_changes(mapping: DataFrame, responses: DataFrame) -> DataFrame:
    polls = Lookup.of(usable_polls(responses))
    first_poll_time = polls.rows.selectExpr("min(polled_at)").scalar()
    polled_grants = polls.join(entries(responses), "polled_at")[
        *GRANT_KEYS, "polled_at", "next_polled_at"
    ]
    intervals = polled_grants.union(
        mapping.select(*GRANT_KEYS, lit(None), first_poll_time)
    )
    return intervals.selectExpr(
        *GRANT_KEYS, "polled_at AS at", "next_polled_at AS until", "1 AS change"
    )


def _custom_changes(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Return custom grant deltas, tracked by raw string key because removals match exact text."""
    grouped_edits = edits.filter(f"{IS_ADD} OR {IS_REMOVE}").groupBy(
        *GRANT_KEYS, expr("edited_at AS at")
    )
    grant_states = grouped_edits.agg(
        expr(f"INT(max_by({IS_ADD}, edit_id)) AS held")
    ).union(mapping.distinct().selectExpr(*GRANT_KEYS, "NULL", "1"))
    # An edit with a null timestamp sorts before the initial mapping row, which always has held = 1.
    grant_window = Window.partitionBy(*GRANT_KEYS).orderBy("at", "held")
    delta = col("held") - lag("held", 1, 0).over(grant_window)
    return grant_states.select(
        expr(bigint_sql(WORKSPACE_KEY)), "identity_name", "at", lit(None), delta
    )


def _merge_access_intervals(deltas: DataFrame, grantee_col: str) -> DataFrame:
    """Merge deltas into one +1 interval per continuous access period of a grantee and workspace.

    Repartitions before unpivoting so that both endpoints are shuffled in one row. On timestamp
    ties, positive deltas sort before negative ones, so adjacent intervals are merged.
    """
    partitioned_deltas = deltas.filter("change <> 0").repartition(
        grantee_col, WORKSPACE_KEY
    )
    endpoints_expr = (
        "stack(2, at, change, until, nvl2(until, -change, 0)) AS (at, change)"
    )
    events = partitioned_deltas.selectExpr(
        grantee_col, WORKSPACE_KEY, endpoints_expr
    ).filter("change <> 0")

    event_window = Window.partitionBy(grantee_col, WORKSPACE_KEY).orderBy(
        "at", desc("change")
    )
    active_grant_count = F.sum("change").over(
        event_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    boundaries = events.withColumn("reasons", active_grant_count).filter(
        "reasons = 0 OR reasons = change"
    )
    periods = boundaries.withColumn("until", lead("at").over(event_window)).filter(
        "reasons > 0"
    )
    return periods.select(grantee_col, WORKSPACE_KEY, "at", "until", "change")
