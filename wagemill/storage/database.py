"""Read and write SQL database tables through Spark's JDBC data source."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.storage.scratch import local_folder
from wagemill.storage.warehouse import WRITE_MODES, EmptyTableError, TableExistsError

URL_CONFIG_KEY = "spark.wagemill.jdbc.url"
CONNECTIONS_CONFIG_KEY = "spark.wagemill.jdbc.connections"
CREDENTIAL_CONFIG_KEYS = {
    "user": "spark.wagemill.jdbc.user",
    "password": "spark.wagemill.jdbc.password",
}

DEFAULT_CONNECTIONS = 8
BATCH_SIZE = 1000
MAX_LOAD_ATTEMPTS = 3

# Each row stores its source partition ID, so reads partition evenly regardless of the data distribution.
PARTITION_COLUMN = "load_part"


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


class Database:
    """A JDBC database client limited to `connections` concurrent tasks, which defaults to the session config.

    The JDBC driver jar must be on Spark's classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        login: Mapping[str, str] | None = None,
        connections: int = 0,
    ):
        self.spark, self.url = spark, url
        self.connections = connections or int(
            spark.conf.get(CONNECTIONS_CONFIG_KEY, str(DEFAULT_CONNECTIONS))
        )
        self.login = dict(login or {})
        self._is_derby = url.startswith("jdbc:derby:")

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Create a client from the session config. Raise `ValueError` if no JDBC URL is set."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        if not url:
            raise ValueError(f"Set {URL_CONFIG_KEY} to the database's JDBC address.")
        credentials = {
            name: spark.conf.get(config_key, None)
            for name, config_key in CREDENTIAL_CONFIG_KEYS.items()
        }
        return cls(
            spark, url, {name: value for name, value in credentials.items() if value}
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database. It does not listen on a port, so it only works in local mode."""
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"Executors cannot see an embedded database. Set {URL_CONFIG_KEY} to a shared one."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.file", str(local_folder() / "derby.log")
        )
        return cls(
            spark,
            f"jdbc:derby:{local_folder()}/database-{uuid.uuid4().hex};create=true",
        )

    def read(
        self, schema: str, table: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table or view.

        Tables created by `write` are read in parallel. For others, pass `predicates` that together
        match every row exactly once; each defines one partition.
        """
        qualified_name = _quote_identifier(schema, table)
        if predicates:
            return self.spark.read.jdbc(
                self.url,
                qualified_name,
                predicates=predicates,
                properties=self._options(),
            )
        df = self._scan(qualified_name)
        if PARTITION_COLUMN not in df.columns:
            return df
        num_partitions = (
            self._number(
                f"SELECT max({_quote_identifier(PARTITION_COLUMN)}) FROM {qualified_name}"
            )
            + 1
        )
        partition_options = {
            "partitionColumn": PARTITION_COLUMN,
            "lowerBound": 0,
            "upperBound": num_partitions,
        }
        return self._scan(
            qualified_name,
            numPartitions=min(num_partitions, self.connections),
            **partition_options,
        ).drop(PARTITION_COLUMN)

    def write(
        self, df: DataFrame, schema: str, table: str, mode: str = "replace"
    ) -> None:
        """Write a DataFrame in `replace`, `append` or `fail` mode, creating the schema and table if needed.

        Tasks write to a staging table, which is promoted in one transaction, so readers never see a partial
        load. `replace` copies rows only if the old table cannot be dropped, such as when views depend on it.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"Unknown mode {mode!r}; choose one of {WRITE_MODES}.")
        target_table = _quote_identifier(schema, table)
        table_exists = self._has_table(schema, table)
        if table_exists and mode == "fail":
            raise TableExistsError(f"Table {target_table} already exists.")
        row_count = df.count()
        if not row_count:
            raise EmptyTableError(f"Refusing to load no rows into {target_table}.")
        self._create_schema_if_absent(schema)
        with self._staged(df, row_count, schema) as staging_table:
            rename_sql = self._rename(staging_table, table)
            columns = ", ".join(map(_quote_identifier, [*df.columns, PARTITION_COLUMN]))
            insert_sql = f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}"
            if not table_exists:
                self.execute(rename_sql)
            elif mode == "append":
                self.execute(insert_sql)
            else:
                try:
                    self.execute(f"DROP TABLE {target_table}", rename_sql)
                except Py4JJavaError:
                    if (
                        self._scan(target_table).dtypes
                        != self._scan(staging_table).dtypes
                    ):
                        raise
                    self.execute(f"DELETE FROM {target_table}", insert_sql)

    def publish_view(self, df: DataFrame, schema: str, name: str) -> DataFrame:
        """Create or replace a view with exactly the columns and rows of `df`, even if empty; return the stored rows.

        The view and its backing table, `<name>_rows`, are swapped in one transaction.
        """
        table = f"{name}_rows"
        view = _quote_identifier(schema, name)
        backing_table = _quote_identifier(schema, table)
        self._create_schema_if_absent(schema)
        with self._staged(df, df.count(), schema) as staging_table:
            drop_sql_by_name = {
                name: f"DROP VIEW {view}",
                table: f"DROP TABLE {backing_table}",
            }
            drop_statements = [
                statement
                for relation, statement in drop_sql_by_name.items()
                if self._has_table(schema, relation)
            ]
            create_sql = f"CREATE VIEW {view} AS SELECT {', '.join(map(_quote_identifier, df.columns))} FROM {backing_table}"
            self.execute(
                *drop_statements, self._rename(staging_table, table), create_sql
            )
        return self.read(schema, table)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _staged(self, df: DataFrame, row_count: int, schema: str) -> Iterator[str]:
        """Load `df` into a staging table, validate the row count and yield the table's qualified name.

        If an executor is lost just after committing, Spark retries its task and duplicates rows. The
        row count check detects this, and the whole load is retried.
        """
        table = f"loading_{uuid.uuid4().hex}"
        staging_table = _quote_identifier(schema, table)
        writer = df.withColumn(PARTITION_COLUMN, F.spark_partition_id()).write.options(
            batchsize=BATCH_SIZE, numPartitions=self.connections
        )
        try:
            for _ in range(MAX_LOAD_ATTEMPTS):
                writer.jdbc(self.url, staging_table, "overwrite", self.login)
                if self._number(f"SELECT count(*) FROM {staging_table}") == row_count:
                    yield staging_table
                    return
            raise RuntimeError(
                f"{MAX_LOAD_ATTEMPTS} loads into {staging_table} did not give {row_count} rows."
            )
        finally:
            if self._has_table(schema, table):
                self.execute(f"DROP TABLE {staging_table}")

    def _rename(self, staging_table: str, table: str) -> str:
        statement = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        return statement.format(staging_table, _quote_identifier(table))

    def _options(self) -> dict[str, str]:
        # Disable predicate pushdown for Derby, which stores text as CLOB and cannot compare it.
        return {
            **self.login,
            "fetchsize": str(BATCH_SIZE),
            "pushDownPredicate": str(not self._is_derby),
        }

    def _scan(self, qualified_name: str, **options) -> DataFrame:
        return self.spark.read.options(**options).jdbc(
            self.url, qualified_name, properties=self._options()
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(self.login)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _number(self, query: str) -> int:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def _has_table(self, schema: str, table: str) -> bool:
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(None, schema, table, None)
            return (schema, table) in _fetch_string_rows(
                result_set, "TABLE_SCHEM", "TABLE_NAME"
            )

    def _create_schema_if_absent(self, schema: str) -> None:
        with self._transaction() as connection:
            if (schema,) not in _fetch_string_rows(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            ):
                connection.createStatement().execute(
                    f"CREATE SCHEMA {_quote_identifier(schema)}"
                )


def _fetch_string_rows(result_set, *columns: str) -> list[tuple[str, ...]]:
    return [
        tuple(map(result_set.getString, columns)) for _ in iter(result_set.next, False)
    ]
