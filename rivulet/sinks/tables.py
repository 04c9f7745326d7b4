"""Relational table targets.

A :class:`RelationalTarget` names a table either in a database reached over
JDBC (``jdbc_url`` set) or in the Spark catalog, stored at ``path``.  Both use
Spark's own writers: the JDBC writer batches inserts per partition over one
connection per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class RelationalTarget:
    """Where a job's rows go: a JDBC table, or a catalog table stored at ``path``."""

    table: str
    jdbc_url: str | None = None
    properties: dict = field(default_factory=dict)
    path: str | None = None
    # DDL column types used when the writer creates the table, e.g.
    # "id VARCHAR(20) NOT NULL, data DOUBLE NOT NULL".
    column_types: str | None = None


def _jdbc_writer(df: DataFrame, target: RelationalTarget, mode: str):
    writer = df.write.mode(mode)
    if target.column_types:
        writer = writer.option("createTableColumnTypes", target.column_types)
    return writer


def create_table(df: DataFrame, target: RelationalTarget) -> None:
    """Create the target table from ``df``; fail if it already exists."""
    if target.jdbc_url:
        _jdbc_writer(df, target, "errorifexists").jdbc(target.jdbc_url, target.table, properties=target.properties)
        return
    writer = df.write.mode("errorifexists")
    if target.path:
        writer = writer.option("path", target.path)
    writer.saveAsTable(target.table)


def append_rows(df: DataFrame, target: RelationalTarget) -> None:
    """Append ``df`` to the target table, creating it when absent."""
    if target.jdbc_url:
        _jdbc_writer(df, target, "append").jdbc(target.jdbc_url, target.table, properties=target.properties)
        return
    writer = df.write.mode("append")
    if target.path:
        writer = writer.option("path", target.path)
    writer.saveAsTable(target.table)


def read_target(spark: SparkSession, target: RelationalTarget) -> DataFrame:
    """Read the target table back."""
    if target.jdbc_url:
        return spark.read.jdbc(target.jdbc_url, target.table, properties=target.properties)
    return spark.table(target.table)


@dataclass
class Database:
    """A database reached over JDBC: Spark writes whole tables, one connection runs statements."""

    url: str
    properties: dict = field(default_factory=dict)

    def write(self, rows: DataFrame, table: str, mode: str, column_types: str | None = None) -> None:
        _jdbc_writer(rows, RelationalTarget(table, column_types=column_types), mode).jdbc(self.url, table, properties=self.properties)

    def connect(self, spark: SparkSession):
        """A ``java.sql.Connection``, opened by the JVM's driver manager."""
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for k, v in self.properties.items():
            properties.setProperty(k, str(v))
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


def append_once(rows: DataFrame, database: Database, table: str, stream: str, batch_id: int, column_types: str | None = None) -> bool:
    """Append a micro-batch to a database table unless it is there already; says whether it was appended.

    The rows are written to a staging table by all tasks.  One transaction then
    copies them into ``table`` and notes the batch in ``<table>_batches``, so a
    batch repeated after a failure at any point adds nothing twice.  ``stream``
    tells batches of different streams apart and must outlive a restart.
    """
    spark, staging, log = rows.sparkSession, f"{table}_staging", f"{table}_batches"
    database.write(rows.limit(0), table, "append", column_types)
    database.write(spark.createDataFrame([], "stream string, batch_id long"), log, "append", "stream VARCHAR(200)")
    database.write(rows, staging, "overwrite", column_types)
    columns, name = ", ".join(rows.columns), stream.replace("'", "''")
    connection = database.connect(spark)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        known = statement.executeQuery(f"SELECT count(*) FROM {log} WHERE stream = '{name}' AND batch_id = {batch_id}")
        known.next()
        if known.getLong(1):
            connection.rollback()
            return False
        statement.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        statement.executeUpdate(f"INSERT INTO {log} (stream, batch_id) VALUES ('{name}', {batch_id})")
        connection.commit()
        return True
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()
