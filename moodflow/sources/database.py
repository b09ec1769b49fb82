"""Count tables in a relational database, each load written exactly once.

Tasks write their rows to a staging table, each under a token of its own. When
all have finished, one transaction moves the rows of the finished tasks to the
count table and notes the load in a ledger. A load that the ledger holds is
never written again, so a stream can repeat a batch after a crash, and a
repeated or lost task leaves nothing behind but staged rows, which the load's
next attempt removes.

Any Python database driver serves: a writer takes a function that connects.
``create_statements`` gives the tables it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from moodflow.sources.counts import JDBC_COLUMN_TYPES

LEDGER = "count_loads"
BLOCK_ROWS = 1000


def staging(table_name: str) -> str:
    return f"{table_name}_staging"


def create_statements() -> list[str]:
    """SQL that creates the count tables, their staging tables and the ledger."""
    tables = [f"CREATE TABLE {name} ({columns})" for name, columns in JDBC_COLUMN_TYPES.items()]
    staged = [f"CREATE TABLE {staging(name)} (load_name VARCHAR(200), task VARCHAR(32), {columns})"
              for name, columns in JDBC_COLUMN_TYPES.items()]
    return [*tables, *staged, f"CREATE TABLE {LEDGER} (table_name VARCHAR(50), load_name VARCHAR(200), "
                              "PRIMARY KEY (table_name, load_name))"]


@dataclass
class Staged(WriterCommitMessage):
    """The token under which a task's rows are staged."""

    task: str


class LoadWriter(DataSourceWriter):
    """Writes one load of one table; Spark calls ``write`` in tasks, then ``commit`` or ``abort`` once."""

    def __init__(self, connect: Callable, table_name: str, load: str, columns: list[str], mark: str):
        self.connect, self.table, self.load, self.columns, self.mark = connect, table_name, load, columns, mark

    def _run(self, work: Callable) -> None:
        """Let ``work`` use a cursor; all it does becomes visible at once, or not at all."""
        connection = self.connect()
        try:
            work(connection.cursor())
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def write(self, iterator: Iterator) -> Staged:
        task, columns = uuid.uuid4().hex, ", ".join(self.columns)
        marks = ", ".join([self.mark] * (len(self.columns) + 2))

        def stage(cursor) -> None:
            for rows in batched(iterator, BLOCK_ROWS):
                cursor.executemany(f"INSERT INTO {staging(self.table)} (load_name, task, {columns}) VALUES ({marks})",
                                   [(self.load, task, *row) for row in rows])

        self._run(stage)
        return Staged(task)

    def commit(self, messages: list[Staged | None]) -> None:
        columns = ", ".join(self.columns)

        def publish(cursor) -> None:
            cursor.execute(f"SELECT load_name FROM {LEDGER} WHERE table_name = {self.mark} AND load_name = {self.mark}",
                           (self.table, self.load))
            if cursor.fetchone() is None:
                # First, so that of two writers of one load the second fails here.
                cursor.execute(f"INSERT INTO {LEDGER} (table_name, load_name) VALUES ({self.mark}, {self.mark})",
                               (self.table, self.load))
                for message in filter(None, messages):
                    cursor.execute(f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging(self.table)} "
                                   f"WHERE task = {self.mark}", (message.task,))
            self._clear(cursor)

        self._run(publish)

    def abort(self, messages: list[Staged | None]) -> None:
        self._run(self._clear)

    def _clear(self, cursor) -> None:
        cursor.execute(f"DELETE FROM {staging(self.table)} WHERE load_name = {self.mark}", (self.load,))


def connection_writer(connect: Callable, mark: str = "%s") -> Callable[[DataFrame, str, str], None]:
    """A writer of count tables through ``connect``, which opens a connection of a Python database driver.

    It is called in tasks and must be picklable. ``mark`` is how the driver
    marks a parameter in SQL (``%s`` or ``?``). The writer takes rows, table
    name and load name; a load written before is left as it is.
    """
    def write(rows: DataFrame, table_name: str, load: str) -> None:
        columns = rows.columns

        class CountLoad(DataSource):
            @classmethod
            def name(cls) -> str:
                return "moodflow_count_load"

            def writer(self, schema, overwrite: bool) -> LoadWriter:
                return LoadWriter(connect, table_name, load, columns, mark)

        rows.sparkSession.dataSource.register(CountLoad)
        rows.write.format(CountLoad.name()).mode("append").save()

    return write
