"""Batches written to database tables so that a batch written again replaces itself.

Executors send the rows of a batch to a staging table of its own.  One transaction then deletes the rows that
the target holds of that batch and inserts the staged ones, so readers see the batch once, before and after a
replay, and a failure at any point leaves the earlier rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame

from logtables.operators.conform import conform_to_table
from logtables.sinks.tables import stored_rows


class DatabaseWriter:
    """A :class:`logtables.sinks.tables.BatchWriter` for a database that Spark reaches over JDBC.

    ``connect`` opens a DB-API connection to the same database, for the transaction: ``lambda: psycopg.connect(...)``.
    A table is named like the last part of its path.  It is created from the first batch if it is missing.
    """

    def __init__(
        self,
        url: str,
        connect: Callable[[], Any],
        properties: dict[str, str] | None = None,
        *,
        batch_size: int = 10_000,
        connections: int | None = None,
    ) -> None:
        self._connect = connect
        self._options = {**(properties or {}), "url": url, "batchsize": str(batch_size)}
        if connections:
            self._options["numPartitions"] = str(connections)

    def __call__(
        self,
        batch: DataFrame,
        path: str,
        source: str,
        batch_id: int,
        *,
        created_at: bool = False,
        limits: Sequence[tuple[str, int | None]] | None = None,
        rejects_path: str | None = None,
        rerun: bool = False,
        day_of: str | None = None,
    ) -> int:
        """As :func:`logtables.sinks.tables.append_batch`; an index of the table does the work of ``day_of``."""
        if limits is not None:
            batch, rejects = conform_to_table(batch, limits)
            if rejects_path is not None:
                self(rejects, rejects_path, source, batch_id)
        rows = stored_rows(batch, source, batch_id, created_at)
        table = path.rstrip("/").rpartition("/")[2]
        staging = re.sub(r"\W", "_", f"{table}_{source}_{batch_id}_staged", flags=re.ASCII)
        self.stage(rows, staging)
        columns = ", ".join(rows.columns)
        with closing(self._connect()) as connection:
            cursor = connection.cursor()
            try:
                cursor.execute(f"CREATE TABLE IF NOT EXISTS {table} AS SELECT {columns} FROM {staging} WHERE 1 = 0")
                cursor.execute(f"DELETE FROM {table} WHERE source = '{source}' AND batch_id = {int(batch_id)}")
                cursor.execute(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
                cursor.execute(f"SELECT count(*) FROM {staging}")
                written = int(cursor.fetchone()[0])
                cursor.execute(f"DROP TABLE {staging}")
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        return written

    def stage(self, rows: DataFrame, table: str) -> None:
        """Send ``rows`` to a table that holds nothing else, replacing what a failed attempt left there."""
        rows.write.format("jdbc").mode("overwrite").options(**self._options, dbtable=table).save()
