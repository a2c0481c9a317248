"""Batched writes to, and parallel reads from, a relational database."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallydock.operators.cleaning import conform_to_schema
from tallydock.operators.constraints import IntegrityError
from tallydock.operators.joins import semi_join
from tallydock.runtime import is_local_mode, materialize
from tallydock.schema import Field, TableSpec

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.tallydock.jdbc."

# SQLSTATE codes.
_DUPLICATE_KEY, _DERBY_DROPPED = "23505", "08006"

_ALL_ROWS_PREDICATE = "1 = 1"
_DERBY_WAIT_FOR_LOCKS = (
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options``, such as user and password, are passed to Spark's JDBC source."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database from the session's ``spark.tallydock.jdbc.*`` settings, or None if ``url`` is unset."""
    settings = {
        k.removeprefix(SETTING_PREFIX): v
        for k, v in spark.conf.getAll.items()
        if k.startswith(SETTING_PREFIX)
    }
    if "url" not in settings:
        return None
    url = settings.pop("url")
    max_connections = settings.pop("maxConnections", Database.max_connections)
    return Database(url, settings, int(max_connections))


@contextmanager
def database_or_stand_in(
    spark: SparkSession, database: Database | None = None
) -> Iterator[Database]:
    """Yield the given or configured database, falling back to an in-memory Derby database dropped on exit.

    The fallback only works in local mode: it runs in the driver JVM, where cluster executors cannot reach it.
    """
    if database := database or get_configured_database(spark):
        yield database
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    java = spark.sparkContext._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tallydock_{uuid.uuid4().hex}"
    with _open_connection(spark, Database(f"{url};create=true")) as connection:
        # Derby escalates large inserts to a table lock, so disable the lock timeout for concurrent writers.
        connection.createStatement().execute(_DERBY_WAIT_FOR_LOCKS)
    try:
        yield Database(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby raises an exception even when the drop succeeds.
            if _DERBY_DROPPED not in _iter_sql_states(spark, error):
                raise


@contextmanager
def _open_connection(spark: SparkSession, database: Database) -> Iterator:
    java = spark.sparkContext._jvm.java
    properties = java.util.Properties()
    for key, value in database.options.items():
        properties.setProperty(key, value)
    connection = java.sql.DriverManager.getConnection(database.url, properties)
    try:
        yield connection
    finally:
        connection.close()


def _iter_sql_states(spark: SparkSession, error: Py4JJavaError) -> Iterator[str]:
    """Yield the SQLSTATE of each SQLException in the error's cause chain."""
    cause = error.java_exception
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            yield cause.getSQLState()
        cause = cause.getCause()


def _build_column_ddl(column: Field, database: Database) -> str:
    sql_type = column.data_type.simpleString().upper()
    if isinstance(column.data_type, StringType):
        sql_type = f"VARCHAR({column.max_length})"
        if database.is_derby:
            # Derby measures length in UTF-16 code units and only accepts null strings from Spark in CLOB columns.
            sql_type = (
                f"{'VARCHAR' if column.required else 'CLOB'}({2 * column.max_length})"
            )
    clauses = [column.name, sql_type]
    if column.default is not None:
        clauses.append(f"DEFAULT '{column.default}'")
    if column.required:
        clauses.append("NOT NULL")
    if column.minimum is not None:
        clauses.append(f"CHECK ({column.name} >= {column.minimum})")
    if column.allowed:
        clauses.append(
            f"CHECK ({column.name} IN ({', '.join(map(repr, column.allowed))}))"
        )
    return " ".join(clauses)


def build_table_ddl(
    spec: TableSpec, database: Database, namespace: str, enforce_fks: bool = False
) -> list[str]:
    """Build the DDL statements for a table, including column types, constraints and the primary key.

    Set ``enforce_fks`` to add foreign key constraints for cleaned and validated data. Otherwise orphan rows are
    allowed, and composite foreign keys only get an index for joins.
    """
    table = f"{namespace}.{spec.name}"
    clauses = [
        *(_build_column_ddl(column, database) for column in spec.fields),
        f"PRIMARY KEY ({', '.join(spec.key)})",
    ]
    # Derby ignores trailing spaces in comparisons, so it would reject distinct uncleaned names as duplicates.
    if spec.unique_name and (enforce_fks or not database.is_derby):
        clauses.append(f"UNIQUE ({spec.unique_name})")
    indexes = []
    for key in spec.foreign_keys:
        columns = ", ".join(key.columns)
        if enforce_fks:
            clauses.append(
                f"FOREIGN KEY ({columns}) REFERENCES {namespace}.{key.parent} ({columns})"
            )
        elif len(key.columns) > 1:
            indexes.append(
                f"CREATE INDEX {spec.name}_{key.name} ON {table} ({columns})"
            )
    return [f"CREATE TABLE {table} ({', '.join(clauses)})", *indexes]


def _normalize_identifier_case(metadata: Any, *names: str) -> list[str]:
    return [
        name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        for name in names
    ]


def create_tables(
    spark: SparkSession,
    database: Database,
    namespace: str,
    specs: Iterable[TableSpec],
    enforce_fks: bool = False,
) -> None:
    """Create the ``namespace`` schema and its tables if they do not exist. ``specs`` must list parent tables first."""
    with _open_connection(spark, database) as connection:
        metadata = connection.getMetaData()
        statement = connection.createStatement()
        if not metadata.getSchemas(
            None, *_normalize_identifier_case(metadata, namespace)
        ).next():
            statement.execute(f"CREATE SCHEMA {namespace}")
        for spec in specs:
            if not metadata.getTables(
                None, *_normalize_identifier_case(metadata, namespace, spec.name), None
            ).next():
                for ddl in build_table_ddl(spec, database, namespace, enforce_fks):
                    statement.execute(ddl)


def count_foreign_keys(
    spark: SparkSession, database: Database, namespace: str, table: str
) -> int:
    """Count the foreign key constraints on a table."""
    with _open_connection(spark, database) as connection:
        metadata, fk_count = connection.getMetaData(), 0
        fk_columns = metadata.getImportedKeys(
            None, *_normalize_identifier_case(metadata, namespace, table)
        )
        while fk_columns.next():
            fk_count += fk_columns.getInt("KEY_SEQ") == 1
        return fk_count


def count_rows(
    spark: SparkSession,
    database: Database,
    table: str,
    predicate: str = _ALL_ROWS_PREDICATE,
) -> int:
    """Count the rows in a table that match a SQL predicate."""
    with _open_connection(spark, database) as connection:
        result = connection.createStatement().executeQuery(
            f"SELECT COUNT(*) FROM {table} WHERE {predicate}"
        )
        result.next()
        return result.getLong(1)


def build_partition_predicates(
    df: DataFrame, column: str, num_partitions: int
) -> list[str]:
    """Build SQL predicates that split ``df`` into evenly sized partitions on an integer column.

    Every value, including null, matches exactly one predicate. The boundaries are quantiles because IDs are
    clustered, so equal-width ranges would produce skewed partitions.
    """
    if num_partitions < 2:
        return [_ALL_ROWS_PREDICATE]
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    (quantiles,) = df.agg(
        F.percentile_approx(column, probabilities, max(10_000, 10 * num_partitions))
    ).first()
    if not (bounds := sorted(set(quantiles or ()))):
        return [_ALL_ROWS_PREDICATE]
    range_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]}",
        *range_predicates,
        f"{column} >= {bounds[-1]}",
        f"{column} IS NULL",
    ]


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    schema: StructType | None = None,
    predicates: Sequence[str] = (_ALL_ROWS_PREDICATE,),
) -> DataFrame:
    """Push ``query`` down to the database and read the result using one connection per predicate.

    Column names and types are taken from ``schema`` by position. Without a schema they come from the database,
    and columns without a valid, unique name are aliased to ``column_<position>``.
    """
    names = schema.names if schema else _column_names(spark, database, query)
    options = {"fetchsize": "10000", **database.options}
    subquery = f"({query}) AS result_rows ({', '.join(names)})"
    df = spark.read.jdbc(
        database.url, subquery, predicates=list(predicates), properties=options
    ).toDF(*names)
    return (
        df.select(*(F.col(column.name).cast(column.dataType) for column in schema))
        if schema
        else df
    )


def _column_names(spark: SparkSession, database: Database, query: str) -> list[str]:
    with _open_connection(spark, database) as connection:
        metadata = connection.prepareStatement(query).getMetaData()
        labels = [
            metadata.getColumnLabel(position).lower()
            for position in range(1, metadata.getColumnCount() + 1)
        ]
    is_valid = [label.isidentifier() and labels.count(label) == 1 for label in labels]
    return [
        label if is_valid[index] else f"column_{index + 1}"
        for index, label in enumerate(labels)
    ]


def append_rows(
    df: DataFrame,
    database: Database,
    namespace: str,
    spec: TableSpec,
    batch_size: int,
    rows_per_transaction: int = 250_000,
    max_attempts: int = 3,
) -> int:
    """Insert rows that are not already in the table, in batches of ``batch_size``, and return the number inserted.

    Rows are written in chunks by key range, with one transaction of about ``rows_per_transaction`` rows per
    connection. If an executor is lost just after committing, its retried task violates the primary key, and the
    chunk is retried with only the missing rows. Reruns are idempotent in the same way. Raises ``IntegrityError``
    if a key already exists with different values.
    """
    spark, table, df = (
        df.sparkSession,
        f"{namespace}.{spec.name}",
        conform_to_schema(df, spec),
    )
    options = {
        **database.options,
        "url": database.url,
        "dbtable": table,
        "batchsize": batch_size,
    }
    if database.url.startswith("jdbc:postgresql:"):
        # Send each batch as multi-row INSERT statements.
        options.setdefault("reWriteBatchedInserts", "true")

    def find_missing_rows(chunk_df: DataFrame) -> tuple[DataFrame, int]:
        row_count, min_id, max_id = chunk_df.agg(
            F.count("*"), F.min(spec.id), F.max(spec.id)
        ).first()
        range_predicate = f"{spec.id} BETWEEN {min_id} AND {max_id}"
        if min_id is None or not count_rows(spark, database, table, range_predicate):
            return chunk_df, row_count
        query = f"SELECT {', '.join(spec.columns)} FROM {table} WHERE {range_predicate}"
        existing_df = read_query(
            spark,
            database,
            query,
            spec.schema,
            build_partition_predicates(chunk_df, spec.id, database.max_connections),
        )
        existing_df = materialize(existing_df, "held-rows")
        missing_df = materialize(chunk_df.subtract(existing_df), "due-rows")
        if (
            conflicts := semi_join(missing_df, existing_df, spec.key)
            .select(*spec.key)
            .head(5)
        ):
            raise IntegrityError(
                f"{table} holds other values under keys such as {[tuple(key) for key in conflicts]}"
            )
        return missing_df, missing_df.count()

    def append_chunk(chunk_df: DataFrame, attempt: int = 1) -> int:
        missing_df, row_count = find_missing_rows(chunk_df)
        # Use one key range per connection so writers do not contend for the same primary key index pages.
        num_writers = max(
            1, min(database.max_connections, math.ceil(row_count / batch_size))
        )
        partitioned_df = missing_df.repartitionByRange(
            num_writers, *spec.key
        ).sortWithinPartitions(*spec.key)
        try:
            partitioned_df.write.format("jdbc").options(**options).mode("append").save()
        except Py4JJavaError as error:
            if attempt == max_attempts or _DUPLICATE_KEY not in _iter_sql_states(
                spark, error
            ):
                raise
            log.warning(
                "Appending to %s failed on attempt %d; resuming with the missing rows",
                table,
                attempt,
            )
            append_chunk(chunk_df, attempt + 1)
        return row_count

    num_chunks = math.ceil(
        df.count() / (rows_per_transaction * database.max_connections)
    )
    if num_chunks > 1:
        df = materialize(
            df.repartitionByRange(num_chunks, spec.id).sortWithinPartitions(spec.id),
            "waves",
        )
    return sum(
        append_chunk(df.filter(predicate))
        for predicate in build_partition_predicates(df, spec.id, num_chunks)
    )
