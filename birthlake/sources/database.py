"""Read and write the fact table in an external relational database over JDBC."""

import logging
import math
import os
import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from birthlake.operators.indicators import COUNTS, TOTAL
from birthlake.operators.ranking import build_range_predicates
from birthlake.registry import INDICATORS, Indicator
from birthlake.schemas import BIRTHS, FACT_KEY
from birthlake.storage import (
    is_local,
    make_folder,
    materialized,
    qualify_path,
    new_working_path,
)

log = logging.getLogger(__name__)

URL_SETTING = "spark.birthlake.jdbc.url"
USER_SETTING = "spark.birthlake.jdbc.user"
TABLE_SETTING = "spark.birthlake.jdbc.table"
CONNECTIONS_SETTING = "spark.birthlake.jdbc.connections"
PASSWORD_ENV_VAR = "BIRTHLAKE_JDBC_PASSWORD"

DEFAULT_TABLE = "fato_nascimentos"
DEFAULT_CONNECTIONS = 8

# Reads are range-partitioned on the leading column of the table's unique index.
_PARTITION_COLUMN = "source_row_number"


@dataclass(frozen=True)
class ExternalFactTable:
    """A fact table in a database that quotes identifiers with `"`, such as PostgreSQL.

    `options` are passed to Spark's JDBC source and may include `user` and `password`. They are kept in memory only
    and excluded from `repr`. Spark redacts passwords from its plans and logs.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = DEFAULT_TABLE
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: tuple[str, ...] = FACT_KEY
    connections: int = DEFAULT_CONNECTIONS
    rows_per_transaction: int = 1_000_000

    def publish(self, births: DataFrame, max_attempts: int = 3) -> None:
        """Insert births whose key is not yet in the database, creating the table if needed.

        Rows are batched by row number range, and each connection commits about `rows_per_transaction` per batch.
        If an executor is lost just after a commit, the task retry violates the unique index, and the next attempt
        inserts only the rows that are still missing.
        """
        births = births.selectExpr(*BIRTHS.names)
        self._append(births.limit(0))
        self._ensure_unique_index()
        for attempts_left in reversed(range(max_attempts)):
            try:
                self._send(
                    births.join(
                        self.read().select(*self.key), list(self.key), "left_anti"
                    )
                )
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise
                log.warning(
                    "publishing to %s failed; sending the missing rows again",
                    self.table,
                )

    def monthly_counts(self) -> DataFrame:
        """Return monthly birth and indicator counts, aggregated in the database to avoid transferring birth rows."""
        return self.query(_monthly_counts_sql(self.table)).select("mes_ref", *COUNTS)

    def create_views(self) -> None:
        """Create each indicator's monthly view in the table's schema if it does not exist."""
        with self._connection() as connection:
            for indicator in INDICATORS:
                name, metadata = (
                    self._beside_table(indicator.view_name),
                    connection.getMetaData(),
                )
                if not metadata.getTables(
                    None, *_normalize_identifier(metadata, name), None
                ).next():
                    connection.createStatement().execute(
                        f"CREATE VIEW {name} AS {_indicator_series_sql(self.table, indicator)}"
                    )

    def relation(self, name: str) -> DataFrame:
        """Read the named view from the table's schema."""
        return self._reader().option("dbtable", self._beside_table(name)).load()

    def read(self) -> DataFrame:
        """Read the table over parallel connections, with column pruning and predicate pushdown."""
        bounds_sql = f'SELECT MIN("{_PARTITION_COLUMN}") AS low, MAX("{_PARTITION_COLUMN}") AS high FROM {self.table}'
        lower_bound, upper_bound = self.query(bounds_sql).first()
        reader = self._reader().option("dbtable", self.table)
        if lower_bound is None:
            return reader.load().filter(F.lit(False))
        partition_options = {
            "partitionColumn": _PARTITION_COLUMN,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return reader.options(
            **partition_options, numPartitions=self.connections
        ).load()

    def query(self, statement: str) -> DataFrame:
        """Run a query in the database, such as a select from a view, and return the result."""
        return self._reader().option("query", statement).load()

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self.options)
        )

    def _append(self, births: DataFrame) -> None:
        writer = births.write.format("jdbc").options(
            url=self.url, dbtable=self.table, batchsize=10_000
        )
        # By default, Spark maps strings to a large-object type that some databases cannot index.
        key_types = ", ".join(
            f"{name} VARCHAR(1024)"
            for name in self.key
            if (name, "string") in births.dtypes
        )
        writer.options(createTableColumnTypes=key_types).options(**self.options).mode(
            "append"
        ).save()

    def _send(self, births: DataFrame) -> None:
        with materialized(births.orderBy(_PARTITION_COLUMN, *self.key)) as new_births:
            num_ranges = math.ceil(
                new_births.count() / (self.connections * self.rows_per_transaction)
            )
            for predicate in build_range_predicates(
                new_births, _PARTITION_COLUMN, num_ranges
            ):
                self._append(
                    new_births.filter(predicate).repartition(
                        self.connections, *self.key
                    )
                )

    def _ensure_unique_index(self) -> None:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema, table = _normalize_identifier(metadata, self.table)
            if not metadata.getIndexInfo(None, schema, table, True, True).next():
                columns = ", ".join(
                    f'"{name}"'
                    for name in dict.fromkeys([_PARTITION_COLUMN, *self.key])
                )
                connection.createStatement().execute(
                    f"CREATE UNIQUE INDEX {table}_key ON {self.table} ({columns})"
                )

    def _beside_table(self, name: str) -> str:
        return "".join(self.table.rpartition(".")[:2]) + name

    def _connection(self) -> closing[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))


def _normalize_identifier(metadata: JavaObject, name: str) -> tuple[str | None, str]:
    """Split an unquoted identifier into (schema, table), using the database's identifier case."""
    schema, _, table = (
        name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
    ).rpartition(".")
    return schema or None, table


def _monthly_counts_sql(table: str) -> str:
    """Build the monthly counts query. Date functions vary by dialect, so use JDBC escapes and concatenation."""
    flag_columns = count_columns = ""
    for indicator in INDICATORS:
        condition = re.sub(
            rf"\b({'|'.join(BIRTHS.names)})\b", r'"\1"', indicator.condition
        )
        flag_columns += (
            f", CASE WHEN {condition} THEN 1 ELSE 0 END AS is_{indicator.name}"
        )
        count_columns += f', CAST(SUM(CAST(is_{indicator.name} AS BIGINT)) AS BIGINT) AS "{indicator.cases_column}"'
    return f"""
        SELECT
            CAST(SUBSTR(CAST(10000 + y AS CHAR(5)), 2) || '-' || SUBSTR(CAST(100 + m AS CHAR(3)), 2) || '-01' AS DATE)
            AS "mes_ref", y AS "ano", m AS "mes", CAST(COUNT(*) AS BIGINT) AS "{TOTAL}"{count_columns}
        FROM (
            SELECT
                CAST({{fn YEAR("dtnasc_iso")}} AS INTEGER) AS y, CAST({{fn MONTH("dtnasc_iso")}} AS INTEGER) AS m{flag_columns}
            FROM {table}
            WHERE "dtnasc_iso" IS NOT NULL
        ) dated
        GROUP BY y, m
    """


def _indicator_series_sql(table: str, indicator: Indicator) -> str:
    """Build an indicator's monthly query. The percentage is rounded half up with integer math for portability."""
    cases = f'"{indicator.cases_column}"'
    total = f'"{TOTAL}"'
    rate_per_million = f"({cases} * 2000000 + {total}) / (2 * {total})"
    rate = f'CAST({rate_per_million} AS DOUBLE PRECISION) / 10000 AS "{indicator.rate_column}"'
    return f'SELECT "mes_ref", "ano", "mes", {total}, {cases}, {rate} FROM ({_monthly_counts_sql(table)}) months'


def get_configured_table(
    spark: SparkSession, key: tuple[str, ...] = FACT_KEY, or_embedded: bool = False
) -> ExternalFactTable:
    """Return the table defined in the Spark config, reading the password from the environment.

    With `or_embedded`, a local session without a JDBC URL falls back to a new embedded Derby database for testing.
    That database is visible only to this process.
    """
    url = spark.conf.get(URL_SETTING, None) or (
        or_embedded and is_local(spark) and _build_embedded_url(spark)
    )
    if not url:
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    credentials = {
        "user": spark.conf.get(USER_SETTING, None),
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    options = {name: value for name, value in credentials.items() if value}
    connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
    return ExternalFactTable(
        spark,
        url,
        spark.conf.get(TABLE_SETTING, DEFAULT_TABLE),
        options,
        key,
        connections,
    )


def _build_embedded_url(spark: SparkSession) -> str:
    folder = qualify_path(spark, new_working_path(spark, "database"))
    make_folder(spark, folder)
    location = urlsplit(folder).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{location}/derby.log"
    )
    return f"jdbc:derby:{location}/births;create=true"
