"""Setup job and maintenance of the manually managed custom mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence import schemas
from rowfence.jobs.inbox import Inbox
from rowfence.operators.joins import join_lookup
from rowfence.plans.views import grouped_mapping_view_sql
from rowfence.tables import StoredTable

IS_ADD = "edit_kind = 'add'"
IS_REMOVE = "edit_kind = 'remove'"


def set_up(mapping: StoredTable, new_grants: DataFrame | None = None) -> None:
    """Create the table if missing, append `new_grants` and define the grouped view `v_<table>`.

    Rerunning appends duplicate grants, which does not affect the rows returned by any view.
    """
    if new_grants is not None:
        mapping.append(new_grants)
    mapping.create_if_absent()
    mapping.spark.sql(grouped_mapping_view_sql(mapping.name))


def get_added_grants(edits: DataFrame) -> DataFrame:
    """Return a (workspace_id, identity_name) mapping row for each 'add' edit."""
    return edits.filter(IS_ADD).select("workspace_id", "identity_name")


def replay_edits(
    mapping: DataFrame, edits: DataFrame, is_new: str = "true"
) -> DataFrame:
    """Return `mapping` with the deduplicated `edits` applied in (edited_at, edit_id) order.

    An 'add' appends its grant and a 'remove' deletes all matching rows, using null-safe equality.
    Edits therefore need no sequential processing: a row is retained if it was added after the
    grant's last removal. Edits that fail the SQL predicate `is_new` are already in `mapping`.
    """
    grant_key = "struct(workspace_id, identity_name) AS pair"
    sort_key = "struct(edited_at, edit_id)"
    additions = edits.filter(IS_ADD).selectExpr(
        grant_key, f"{sort_key} AS added", f"{is_new} AS is_new"
    )
    removals = (
        edits.filter(IS_REMOVE)
        .groupBy(expr(grant_key))
        .agg(
            expr(f"max({sort_key}) AS removed"),
            expr(f"max_by({is_new}, {sort_key}) AS starts_afresh"),
        )
    )
    grants = mapping.selectExpr(grant_key).unionByName(
        additions.distinct(), allowMissingColumns=True
    )
    keep_existing = "added IS NULL AND starts_afresh IS NOT TRUE"
    keep_added = "(removed IS NULL OR added > removed) AND (is_new OR starts_afresh)"
    return (
        join_lookup(grants, removals, "pair", "left")
        .filter(f"{keep_existing} OR {keep_added}")
        .select("pair.*")
    )


def apply_edits(mapping: StoredTable, edits: DataFrame) -> int:
    """Apply `edits` to the stored mapping in a single write and return the resulting row count.

    The full edit history is persisted, so batching, arrival order and duplicates have no effect.
    """
    inbox = Inbox(mapping, schemas.MAPPING_EDITS, ["edit_id"])
    load_id = inbox.next_delivery()
    is_new = f"load_id > '{inbox.written_until()}'"
    inbox.add(inbox.unseen(edits), f"'{load_id}'")
    row_count = mapping.overwrite(
        replay_edits(mapping.read(), inbox.read(), is_new), load_id
    )
    inbox.mark_done(load_id)
    return row_count
