"""Read and write the report table in a SQL database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, REPORT_COLUMNS

SETTINGS_PREFIX = "spark.quartercast.jdbc"

# SQL column types of the report table.
_COLUMN_TYPES = {
    "company_symbol": "VARCHAR(20) NOT NULL",
    "date": "DATE NOT NULL",
    "reported_eps": "DECIMAL(10,4)",
    "estimated_eps": "DECIMAL(10,4)",
    "net_income": "BIGINT",
    "sales": "DOUBLE PRECISION",
    "average_shares": "DOUBLE PRECISION",
    "income_from_continuing_operations": "DOUBLE PRECISION",
    "predicted_eps": "DOUBLE PRECISION",
    "difference": "DOUBLE PRECISION",
}
_JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC settings for the report table, including the limit on concurrent connections."""

    url: str = field(repr=False)
    table: str = "eps_report"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcConfig | None:
        """Build a config from ``spark.quartercast.jdbc.<field>``; return None if no URL is set."""
        settings: dict[str, Any] = {
            name: value
            for name in ("url", "table", "user", "password", "driver", "connections")
            if (value := spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None))
        }
        if "connections" in settings:
            settings["connections"] = int(settings["connections"])
        return cls(**settings) if "url" in settings else None

    @classmethod
    def embedded(cls, spark: SparkSession, table: str = "eps_report") -> JdbcConfig:
        """Configure an in-memory Derby database for local testing, visible only to its process."""
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"Executors cannot see an embedded database; set {SETTINGS_PREFIX}.url"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:quartercast;create=true", table)

    def properties(self) -> dict[str, str]:
        """Return the credentials and driver class as JDBC properties, omitting unset values."""
        props = {"user": self.user, "password": self.password, "driver": self.driver}
        return {name: value for name, value in props.items() if value}


class JdbcReportTable:
    """A report table with an auto-increment ``id``, created on the first write.

    Spark commits each partition of a JDBC write separately, so a failed job could leave a partial
    report and a retried task could insert duplicates. Executors therefore write to a staging table.
    An overwrite swaps that table in by renaming it; an append copies its rows in one transaction.
    """

    def __init__(self, spark: SparkSession, config: JdbcConfig) -> None:
        self._spark = spark
        self._connection = config
        self._is_mysql = config.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
        self._is_derby = config.url.startswith("jdbc:derby")
        # Derby measures length in UTF-16 code units, so 20 code points may need up to 40.
        self._types = _COLUMN_TYPES | (
            {COMPANY: "VARCHAR(40) NOT NULL"} if self._is_derby else {}
        )

    def add(self, report_df: DataFrame) -> None:
        """Append one run's report. Rows must use the table's types, one per company and date."""
        self._create_if_absent()
        self._insert_once(report_df, self._connection.table)

    def overwrite(self, report_df: DataFrame) -> None:
        """Overwrite the table with one run's report, writing each row to the database only once.

        The table is recreated, so manually added grants and indexes must be reapplied.
        """
        self._create_if_absent()
        with self._new_table(self._report_types()) as staging:
            self._load(report_df.select(*REPORT_COLUMNS), staging)
            if self._numbers(["COUNT(*)"], staging) != [report_df.count()]:
                self._execute(f"DELETE FROM {staging}")
                self._insert_once(report_df, staging)
            self._swap_names(self._connection.table, staging)

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ``id`` range, with predicate pushdown."""
        config = self._connection
        id_col = self._quoted("id")
        min_id, max_id = self._numbers(
            [f"MIN({id_col})", f"MAX({id_col})"], config.table
        )
        return self._spark.read.option("fetchsize", _JDBC_BATCH_SIZE).jdbc(
            config.url,
            config.table,
            column="id",
            lowerBound=min_id,
            upperBound=max_id + config.connections,
            numPartitions=config.connections,
            properties=config.properties(),
        )

    def table_definition(self) -> str:
        """Return the ``CREATE TABLE`` statement, including column types and constraints."""
        return self._create_statement(self._connection.table, self._report_types())

    def _report_types(self) -> dict[str, str]:
        identity_clause = (
            "AUTO_INCREMENT" if self._is_mysql else "GENERATED ALWAYS AS IDENTITY"
        )
        return {"id": f"BIGINT NOT NULL {identity_clause} PRIMARY KEY", **self._types}

    def _insert_once(self, report_df: DataFrame, table: str) -> None:
        """Insert the rows in one transaction, removing any duplicates caused by task retries."""
        # Collations may ignore case or trailing spaces, so deduplicate on the symbol's bytes.
        with self._new_table(
            {"symbol_bytes": "VARCHAR(160) NOT NULL", **self._types}
        ) as staging:
            staging_df = report_df.select(
                F.hex(COMPANY).alias("symbol_bytes"), *REPORT_COLUMNS
            )
            self._load(staging_df, staging)
            (staged_count,) = self._numbers(["COUNT(*)"], staging)
            source = (
                staging
                if staged_count == report_df.count()
                else f"(SELECT DISTINCT * FROM {staging})"
            )
            columns = ", ".join(map(self._quoted, REPORT_COLUMNS))
            self._execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source} staged"
            )

    def _swap_names(self, table_a: str, table_b: str) -> None:
        """Atomically swap the names of two tables."""
        temp_name = self._new_name()
        renames = [(table_a, temp_name), (table_b, table_a), (temp_name, table_b)]
        if self._is_mysql:
            self._execute(
                "RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)
            )
        else:
            template = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            self._execute(
                *[template.format(old, new.rpartition(".")[2]) for old, new in renames]
            )

    def _new_name(self) -> str:
        return f"{self._connection.table}_{uuid.uuid4().hex[:12]}"

    @contextmanager
    def _new_table(self, columns: dict[str, str]) -> Iterator[str]:
        name = self._new_name()
        self._execute(self._create_statement(name, columns))
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _load(self, df: DataFrame, table: str) -> None:
        config = self._connection
        writer = df.write.options(
            numPartitions=config.connections, batchsize=_JDBC_BATCH_SIZE
        )
        writer.jdbc(config.url, table, "append", config.properties())

    def _quoted(self, name: str) -> str:
        return f"`{name}`" if self._is_mysql else f'"{name}"'

    def _create_statement(self, table: str, columns: dict[str, str]) -> str:
        column_defs = ", ".join(
            f"{self._quoted(name)} {dtype}" for name, dtype in columns.items()
        )
        return f"CREATE TABLE {table} ({column_defs})"

    def _create_if_absent(self) -> None:
        try:
            self._execute(f"SELECT 1 FROM {self._connection.table} WHERE 1 = 0")
        except Py4JJavaError:
            self._execute(self.table_definition())

    def _numbers(self, aggregates: list[str], table: str) -> list[int]:
        with self._transaction() as statement:
            result_set = statement.executeQuery(
                f"SELECT {', '.join(aggregates)} FROM {table}"
            )
            result_set.next()
            return [result_set.getLong(index + 1) for index in range(len(aggregates))]

    def _execute(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction; commit on success and roll back on failure."""
        jvm, config = self._spark._jvm, self._connection
        if config.driver:
            # DriverManager cannot find a driver supplied via --jars until Spark registers it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                config.driver
            )
        conn = jvm.java.sql.DriverManager.getConnection(
            config.url, config.user, config.password
        )
        try:
            conn.setAutoCommit(False)
            yield conn.createStatement()
            conn.commit()
        except BaseException:
            conn.rollback()
            raise
        finally:
            conn.close()
