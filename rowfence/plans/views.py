"""Generate the DDL for published views.

A restricted view joins its source to the reader's workspaces and their names. The reader, grants
and names are all resolved at query time, as is the join strategy:

- If the workspaces fit the broadcast limit, they are broadcast and the source is not shuffled.
- Otherwise only their hash buckets, of which there is a fixed number, are broadcast. These
  prefilter the source at the scan, and the remaining rows go through an exact salted shuffle join.

The view contains a branch for each strategy. One branch receives no workspaces, so adaptive query
execution prunes it without a scan. A simpler view is enough while the mappings are small enough
for Spark to broadcast them automatically.

The strategy depends only on the ids, so a query that selects no workspace name does not read the
registry. The names share the broadcast budget left over by the ids. Names that exceed their share
go through a salted shuffle join, which is also pruned if there are none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    AtomicType,
    DatetimeType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowfence.access.identity import READER_SQL
from rowfence.access.names import LATEST_ROW_SQL, resolve_name_column
from rowfence.config import Deployment, MappingNames, PublishRules, TableName
from rowfence.functions.ids import WORKSPACE_KEY, key_from_number_sql, key_from_text_sql
from rowfence.functions.sqltext import quote_name, quote_string

# Upper bound on the broadcast overhead per workspace, excluding its id and name.
_WORKSPACE_BYTES = 256
_HASH_BUCKET_BYTES = 16
_MIN_HASH_BUCKETS = 1 << 16
_MAX_SALTS = 1024


def key_column(schema: StructType, rules: PublishRules) -> StructField | None:
    """Return the source's workspace key field, or None if it has none."""
    matches = [field for field in schema if field.name == WORKSPACE_KEY]
    if rules.ignore_key_case:
        matches += [field for field in schema if field.name.lower() == WORKSPACE_KEY]
    return matches[0] if matches else None


def grouped_mapping_view_sql(mapping: TableName) -> str:
    """Return the DDL for a view that groups the custom mapping's identities by workspace."""
    return f"""
        CREATE OR REPLACE VIEW {mapping.view().sql} AS
        SELECT workspace_id, array_sort(collect_set(identity_name)) AS identity_name
        FROM {mapping.sql}
        GROUP BY workspace_id
    """


def passthrough_view_sql(deployment: Deployment, source: TableName) -> str:
    """Return the DDL for an unfiltered view of `source`."""
    return f"{_create_view_clause(deployment, source)} TABLE {source.sql}"


@dataclass(frozen=True)
class RestrictedView:
    """DDL builder for a view that filters `source` to the current reader's workspaces."""

    deployment: Deployment
    source: TableName
    columns: StructType
    broadcast_bytes: int

    def for_any_size(self, num_tasks: int) -> str:
        """Return the view DDL for mappings of any size.

        Above `broadcast_bytes`, each workspace is salted across a third of the shuffle tasks.
        """
        num_salts = min(num_tasks // 3 + 1, _MAX_SALTS)
        salt = f"pmod(hash(source.{quote_name(_salt_column(self.columns, self._key))}), {num_salts})"
        exploded_salts = f"explode(sequence(0, {num_salts - 1})) AS salt"
        id_bytes = f"sum(octet_length(STRING(workspace_id)) + {_WORKSPACE_BYTES})"
        join_names = "SELECT /*+ MERGE(n) */ * FROM {} LEFT JOIN {} AS n USING (workspace_id)".format
        name_sql = "coalesce(scope.name, long_names.name)"
        return f"""
            {self._head()},
            names AS (
                SELECT workspace_id, {LATEST_ROW_SQL}.workspace_name AS name FROM registry GROUP BY 1
            ),
            visible AS (SELECT DISTINCT workspace_id FROM granted),
            room AS (SELECT try_divide({self.broadcast_bytes} - {id_bytes}, count(1)) FROM visible),
            few AS (SELECT * FROM visible WHERE (TABLE room) >= 0),
            many AS (SELECT * FROM visible WHERE (TABLE room) < 0),
            overlong AS (
                SELECT workspace_id FROM registry
                WHERE workspace_id IS NOT NULL AND octet_length(workspace_name) > (TABLE room)
            ),
            short_names AS (SELECT * FROM names ANTI JOIN overlong USING (workspace_id)),
            long_names AS (
                SELECT workspace_id, salt, max(name) AS name
                FROM (SELECT *, {exploded_salts} FROM names
                      SEMI JOIN overlong USING (workspace_id) SEMI JOIN few USING (workspace_id))
                GROUP BY 1, 2
            ),
            scope AS (SELECT *, {exploded_salts} FROM ({join_names("many", "names")}))
            SELECT /*+ BROADCAST(scope), MERGE(long_names) */ {self._shown_from_source(name_sql)}
            JOIN ({join_names("few", "short_names")}) AS scope ON {self._source_key} = scope.workspace_id
            LEFT JOIN long_names
                ON {self._source_key} = long_names.workspace_id AND {salt} = long_names.salt
            UNION ALL
            {self._filtered_then_joined("many")} AND {salt} = scope.salt
        """

    def for_small_mappings(self) -> str:
        """Return the view DDL for mappings small enough to be broadcast automatically.

        `scope` is built without a join, so Spark can estimate its size from the file sizes.
        """
        return f"""
            {self._head()},
            scope AS (
                SELECT workspace_id, {LATEST_ROW_SQL}.workspace_name AS name
                FROM (SELECT *, false AS is_granted FROM registry
                      UNION ALL SELECT workspace_id, NULL, NULL, true FROM granted)
                GROUP BY 1 HAVING any(is_granted)
            )
            {self._filtered_then_joined("granted")}
        """

    @property
    def _key(self) -> StructField:
        return key_column(self.columns, self.deployment.rules)

    @property
    def _source_key(self) -> str:
        return f"source.{quote_name(self._key.name)}"

    def _head(self) -> str:
        """Return the CREATE VIEW clause with the `registry` and `granted` CTEs.

        `granted` holds the reader's workspace ids and may contain duplicates.
        """
        names = self.deployment.mappings
        key_type = self._key.dataType
        key_sql = f"{key_from_number_sql(key_type)} AS workspace_id"
        return f"""
            {_create_view_clause(self.deployment, self.source)}
            WITH registry AS (
                SELECT {key_sql}, creation_time, workspace_name FROM {_live_table_sql(names, names.registry)}
            ),
            granted AS (
                SELECT workspace_id
                FROM (SELECT {key_sql}, identity_name FROM {_live_table_sql(names, names.account_mapping)}
                      UNION ALL
                      SELECT {key_from_text_sql(key_type)}, identity_name
                      FROM {_live_table_sql(names, names.custom_mapping)})
                WHERE workspace_id IS NOT NULL AND ({_entitled_sql(self.deployment)})
            )"""

    def _shown_from_source(self, name_sql: str = "scope.name") -> str:
        name_column = resolve_name_column(self.columns.names)
        return f"{name_sql} AS {name_column}, source.* FROM {self.source.sql} AS source"

    def _filtered_then_joined(self, ids_cte: str) -> str:
        """Return SQL that prefilters the source by `ids_cte`'s hash buckets, then joins `scope`."""
        num_buckets = max(self.broadcast_bytes // _HASH_BUCKET_BYTES, _MIN_HASH_BUCKETS)
        key_template = (
            "{}"
            if isinstance(self._key.dataType, StringType)
            else "try_cast({} AS LONG)"
        )
        bucket_sql = f"pmod(xxhash64({key_template}), {num_buckets})".format
        return f"""
            SELECT /*+ BROADCAST(buckets) */ {self._shown_from_source()}
            SEMI JOIN (SELECT DISTINCT {bucket_sql("workspace_id")} AS bucket FROM {ids_cte}) AS buckets
                ON {bucket_sql(self._source_key)} = buckets.bucket
            JOIN scope ON {self._source_key} = scope.workspace_id"""


def _create_view_clause(deployment: Deployment, source: TableName) -> str:
    evolution = " WITH SCHEMA EVOLUTION" if deployment.rules.follow_new_columns else ""
    return f"CREATE OR REPLACE VIEW {source.view(deployment.destination).sql}{evolution} AS"


def _live_table_sql(names: MappingNames, table: str) -> str:
    return names.qualified(table).live().sql


def _entitled_sql(deployment: Deployment) -> str:
    """Return a predicate for whether a grant to `identity_name` applies to the current reader."""
    members_table = _live_table_sql(
        deployment.mappings, deployment.mappings.group_members
    )
    groups_sql = (
        f"SELECT group_name FROM {members_table} WHERE member_name = {READER_SQL}"
    )
    predicate = f"identity_name IN ({groups_sql} UNION ALL SELECT {READER_SQL})"
    if (admin_group := deployment.rules.admin_group) is not None:
        predicate += (
            f" OR EXISTS ({groups_sql} AND group_name = {quote_string(admin_group)})"
        )
    return predicate


def _salt_column(schema: StructType, key: StructField) -> str:
    """Choose a narrow column to salt by; a random salt would prevent predicate pushdown."""
    candidates = [
        field
        for field in schema
        if field != key
        and isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    fixed_width = [
        field
        for field in candidates
        if isinstance(field.dataType, (NumericType, DatetimeType))
    ]
    return [*fixed_width, *candidates, key][0].name
