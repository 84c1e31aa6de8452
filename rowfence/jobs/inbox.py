"""Staging of job input, so that late-arriving and duplicate rows are handled safely."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowfence import schemas
from rowfence.tables import StoredTable

_LOAD_ID_PREFIX = "load"
_LOAD_ID_DIGITS = 10


class Inbox:
    """Stages deduplicated input rows in `<table>_inbox`, alongside the `target` table.

    Each row has a `load_id`. Load IDs sort in arrival order, and the rows of a load are immutable.
    A job labels its write with the last load it includes, committing data and progress atomically,
    so every row is applied exactly once even if the job is interrupted.
    """

    def __init__(self, target: StoredTable, schema: StructType, keys: Sequence[str]):
        self._target, self._keys = target, list(keys)
        self._table = replace(
            target,
            name=target.name.suffixed("inbox"),
            schema=schemas.extend_schema(schema, load_id=schemas.TEXT),
            comment=f"All input received for {target.name.table}",
        )
        self._is_new = not self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def unseen(self, df: DataFrame) -> DataFrame:
        return df if self._is_new else df.join(self.read(), self._keys, "anti")

    def next_delivery(self) -> str:
        """Return a load ID that sorts after all existing IDs, regardless of their suffixes."""
        max_staged_id = (
            None if self._is_new else self.read().selectExpr("max(load_id)").first()[0]
        )
        last_id = max(max_staged_id or "", self.written_until())
        sequence_number = (
            int(last_id.removeprefix(_LOAD_ID_PREFIX)[:_LOAD_ID_DIGITS])
            if last_id
            else 0
        )
        return f"{_LOAD_ID_PREFIX}{sequence_number + 1:0{_LOAD_ID_DIGITS}}"

    def add(self, new_rows: DataFrame, load_id_sql: str) -> None:
        self._table.append(
            self._table.fitted(new_rows.selectExpr("*", f"{load_id_sql} AS load_id"))
        )
        self._is_new = False

    def done_until(self) -> str:
        """Return the last load ID passed to `mark_done`."""
        return "" if self._is_new else self._table.progress()

    def written_until(self) -> str:
        """Return the last load ID committed to the target, even if `mark_done` was not reached."""
        label = self._target.label() or ""
        return max(
            self.done_until(), label if label.startswith(_LOAD_ID_PREFIX) else ""
        )

    def mark_done(self, load_id: str) -> None:
        self._table.note_progress(load_id)
