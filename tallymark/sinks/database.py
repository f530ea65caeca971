"""An offset ledger stored in a relational database and accessed over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymark.folders import is_single_process, materialize
from tallymark.operators.ledger import parse_ledger, find_unparsable_rows
from tallymark.sinks.ledger import LEDGER_COLUMNS, Ledger

URL_SETTING = "spark.tallymark.ledger.url"
PROPERTY_PREFIX = "spark.tallymark.ledger.property."

# The ledger table name used by existing consumers.
DEFAULT_TABLE = "kafka_offsets"

_TOPIC_TYPE = "VARCHAR(512)"
_NUMBER_TYPES = {"bigint": "BIGINT", "string": "VARCHAR(20)"}

# Additional expressions to compare for an exact string match. SQL equality ignores trailing
# spaces, and some default collations are also case- and accent-insensitive.
_EXACT_TEXT_BY_DEFAULT = "LENGTH({})"
_EXACT_TEXT = {
    "MySQL": "CAST(CONVERT({} USING utf8mb4) AS BINARY)",
    "MariaDB": "CAST(CONVERT({} USING utf8mb4) AS BINARY)",
    "Microsoft SQL Server": "CAST(CAST({} AS NVARCHAR(512)) AS VARBINARY(1024))",
}


@dataclass(frozen=True)
class DatabaseConfig:
    """Connection settings: a JDBC URL, properties such as `user`, and a connection limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 4


def get_database_config(
    spark: SparkSession, url: str | None = None
) -> DatabaseConfig | None:
    """Read JDBC settings from the session, with an optional `url` override; None if no URL."""
    url = url or spark.conf.get(URL_SETTING, None)
    if not url:
        return None
    properties = {
        key.removeprefix(PROPERTY_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(PROPERTY_PREFIX)
    }
    return DatabaseConfig(url, properties)


def create_embedded_database(spark: SparkSession) -> DatabaseConfig:
    """Return the config for a new process-local, in-memory Derby database for trial runs."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return DatabaseConfig(f"jdbc:derby:memory:ledger_{uuid.uuid4().hex};create=true")


def build_upsert_statements(
    dialect: str,
    ledger: str,
    columns: Sequence[str],
    staging_table: str,
    upsert_id: str,
) -> list[str]:
    """Build the SQL statements that upsert staged rows into the ledger without using `MERGE`.

    `columns` are the quoted names shared by both tables; `dialect` is the JDBC product name.
    """
    topic, partition, offset = columns
    exact_expr = _EXACT_TEXT.get(dialect, _EXACT_TEXT_BY_DEFAULT).format
    upsert_filter = f"s.upsert_id = '{upsert_id}'"
    join_condition = (
        f"s.{topic} = {ledger}.{topic} AND {exact_expr(f's.{topic}')} = {exact_expr(f'{ledger}.{topic}')} "
        f"AND s.{partition} = {ledger}.{partition}"
    )
    from_staging = f"FROM {staging_table} s WHERE {upsert_filter} AND {join_condition}"
    column_list = ", ".join(columns)
    # A retried task may have staged its rows twice, so deduplicate with MAX and DISTINCT.
    dedup_query = (
        f"SELECT DISTINCT {column_list}, {exact_expr(topic)} AS exact_topic FROM {staging_table} s "
        f"WHERE {upsert_filter} AND {offset} IS NOT NULL"
    )
    return [
        f"DELETE FROM {ledger} WHERE EXISTS (SELECT 1 {from_staging} AND s.{offset} IS NULL)",
        f"UPDATE {ledger} SET {offset} = (SELECT MAX(s.{offset}) {from_staging}) "
        f"WHERE EXISTS (SELECT 1 {from_staging})",
        f"INSERT INTO {ledger} ({column_list}) SELECT {column_list} FROM ({dedup_query}) s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {ledger} WHERE {join_condition})",
        f"DELETE FROM {staging_table} WHERE upsert_id = '{upsert_id}'",
    ]


class DatabaseLedger(Ledger):
    """A ledger table with three columns: topic, partition and offset, in that order.

    The table is created if it is missing. An existing table may use any column names and may store
    numbers as strings. Executors write new offsets to the permanent table `<table>_staging`, tagged
    with an upsert ID so that writers can share it. A single transaction then applies and deletes
    the staged rows.
    """

    def __init__(
        self, spark: SparkSession, database: DatabaseConfig, table: str = DEFAULT_TABLE
    ):
        self._spark = spark
        self._database = database
        self._table = table
        self._staging = f"{table}_staging"
        self._has_staging = False
        with self._transaction() as connection:
            self._quote_mark = connection.getMetaData().getIdentifierQuoteString()
            self._product = connection.getMetaData().getDatabaseProductName()
            sql_types = {
                "topic": _TOPIC_TYPE,
                "partition": "BIGINT",
                "offset": "BIGINT",
            }
            columns = {
                self._quote(name): f"{sql_type} NOT NULL"
                for name, sql_type in sql_types.items()
            }
            _create_table_if_missing(connection, table, columns)
        self._types = {
            name: "string" if data_type == "string" else "bigint"
            for name, data_type in self._reader().load().dtypes
        }

    def read(self) -> DataFrame:
        return materialize(parse_ledger(self._rows()))

    def is_new(self) -> bool:
        return self._reader().load().isEmpty()

    def unparsable(self) -> DataFrame:
        """Return the malformed rows that `read` drops from a string-typed ledger."""
        return find_unparsable_rows(self._rows())

    def upsert(self, offsets: DataFrame) -> None:
        self._prepare_staging()
        upsert_id = uuid.uuid4().hex
        column_mapping = zip(LEDGER_COLUMNS, self._types.items(), strict=True)
        staged = offsets.select(
            lit(upsert_id).alias("upsert_id"),
            *(
                col(source).cast(data_type).alias(target)
                for source, (target, data_type) in column_mapping
            ),
        )
        quoted_columns = [self._quote(name) for name in self._types]
        *upsert_statements, cleanup_statement = build_upsert_statements(
            self._product, self._table, quoted_columns, self._staging, upsert_id
        )
        try:
            staged.write.save(
                format="jdbc", mode="append", **self._options(self._staging)
            )
            with self._transaction() as connection:
                _execute(connection, *upsert_statements, cleanup_statement)
        except Exception:
            with self._transaction() as connection:
                _execute(connection, cleanup_statement)
            raise

    def _prepare_staging(self) -> None:
        if self._has_staging:
            return
        topic_col, *numeric_cols = self._types
        columns = {"upsert_id": "VARCHAR(32)", self._quote(topic_col): _TOPIC_TYPE}
        columns |= {
            self._quote(name): _NUMBER_TYPES[self._types[name]] for name in numeric_cols
        }
        with self._transaction() as connection:
            _create_table_if_missing(connection, self._staging, columns)
        self._has_staging = True

    def _rows(self) -> DataFrame:
        reader, (_, partition_col, _) = self._reader(), self._types
        if self._types[partition_col] == "bigint":
            lower, upper = self._extent(self._quote(partition_col))
            reader = reader.options(
                partitionColumn=partition_col, lowerBound=lower, upperBound=upper
            )
        df = reader.load().toDF("topic", "partition_id", "offset_text")
        return df.select(
            "topic", col("partition_id").cast("long"), col("offset_text").cast("string")
        )

    def _extent(self, column: str) -> tuple[int, int]:
        """Return the min and max of a numeric column, or (0, 0) if the table is empty."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {self._table}"
            )
            result_set.next()
            return result_set.getLong(1), result_set.getLong(2)

    def _reader(self):
        return self._spark.read.format("jdbc").options(**self._options(self._table))

    def _options(self, table: str) -> dict[str, str]:
        return {
            "fetchsize": "10000",
            **self._database.properties,
            "url": self._database.url,
            "dbtable": table,
            "numPartitions": str(self._database.max_connections),
        }

    def _quote(self, name: str) -> str:
        return f"{self._quote_mark}{name}{self._quote_mark}"

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._database.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _table_exists(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        table = table.upper()
    elif metadata.storesLowerCaseIdentifiers():
        table = table.lower()
    schema, _, name = table.rpartition(".")
    pattern = name.replace("_", f"{metadata.getSearchStringEscape()}_")
    return metadata.getTables(
        connection.getCatalog(), schema or None, pattern, None
    ).next()


def _create_table_if_missing(
    connection, table: str, columns: Mapping[str, str]
) -> None:
    """Create the table if it does not exist, with an index on all columns but the last."""
    if not _table_exists(connection, table):
        column_defs = ", ".join(
            f"{name} {sql_type}" for name, sql_type in columns.items()
        )
        index_columns = ", ".join(list(columns)[:-1])
        _execute(
            connection,
            f"CREATE TABLE {table} ({column_defs})",
            f"CREATE INDEX {table.rpartition('.')[2]}_key ON {table} ({index_columns})",
        )


def _execute(connection, *statements: str) -> None:
    with closing(connection.createStatement()) as statement:
        for sql in statements:
            statement.executeUpdate(sql)
