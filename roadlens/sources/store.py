"""Table sinks: overwrite with schema enforcement, append, replace, and write-if-nonempty.

Tables are Parquet tables of a catalog database, so any Spark job reads them by name. An overwrite
or replace writes a fresh folder and then points the table at it: a write that fails leaves the
table as it was, running readers keep their files, and nothing is deleted. Folders that no table
points at any more stay until an operator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.operators.materialize import materialize
from roadlens.session import scratch_folder


#: Description of tables whose rows come from a stream; other writes would hide or lose them.
STREAMED = "written by a stream"


class SchemaMismatch(ValueError):
    """Raised when a write would change the schema of a table that enforces its schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class TableStore:
    """Named tables of one catalog database, by default the session's current one."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def full_name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def folder(self, purpose: str) -> str:
        """A path under the database's own location."""
        return f"{self.spark.catalog.getDatabase(self.database).locationUri.rstrip('/')}/{purpose}"

    def create_streamed(self, table: str, schema: str) -> None:
        """Register an empty table for a stream to append to, unless it exists."""
        if self.exists(table):
            if self.spark.catalog.getTable(self.full_name(table)).description != STREAMED:
                raise ValueError(f"{table} is not written by a stream")
            return
        fields = self.spark.createDataFrame([], schema).schema
        path = self.folder(f"{table}-{uuid.uuid4().hex}")
        self.spark.catalog.createTable(self.full_name(table), path=path, source="parquet", schema=fields, description=STREAMED)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.full_name(table))

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the rows of a table; the columns and types must stay as they are."""
        self._check_schema(df, table)
        return self.replace(df, table)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Add rows to a table; the columns and types must match."""
        if not self.exists(table):
            return self.replace(df, table)
        self._check_schema(df, table)
        self._check_not_streamed(table)
        df.write.insertInto(self.full_name(table))
        return self.read(table)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Replace rows and schema of a table."""
        name, exists = self.full_name(table), self.exists(table)
        if exists and self.spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table: replacing it would delete its files")
        if exists:
            self._check_not_streamed(table)
        folder = self.folder(f"{table}-{uuid.uuid4().hex}")
        df.write.parquet(folder)
        if exists and _shape(self.read(table).schema) == _shape(df.schema):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            return self.read(table)
        if exists:
            self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
        self.spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
        return self.read(table)

    def overwrite_if_nonempty(self, df: DataFrame, table: str) -> bool:
        """Overwrite only when ``df`` has rows; otherwise leave the old table untouched.

        ``df`` is materialized once, so that the emptiness test and the write see the same rows
        even when the input is not repeatable.
        """
        frozen = materialize(df)
        if frozen.isEmpty():
            return False
        self.overwrite(frozen, table)
        return True

    def _check_not_streamed(self, table: str) -> None:
        if self.spark.catalog.getTable(self.full_name(table)).description == STREAMED:
            raise ValueError(f"{table} is written by a stream")

    def _check_schema(self, df: DataFrame, table: str) -> None:
        if self.exists(table) and _shape(self.read(table).schema) != _shape(df.schema):
            raise SchemaMismatch(
                f"table {table} has columns {_shape(self.read(table).schema)}, the write has {_shape(df.schema)}"
            )


def new_database(spark: SparkSession) -> str:
    """Create a database of its own for one run, kept under the shared checkpoint folder."""
    name = f"tables_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{scratch_folder(spark, 'tables')}'")
    return name


def ensure_namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    """Create a database if it is missing, make it current and return (catalog, database)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)
    row = spark.sql("SELECT current_catalog() AS c, current_database() AS d").first()
    return row["c"], row["d"]
