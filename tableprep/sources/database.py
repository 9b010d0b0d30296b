"""Parallel reads of tables and queries from a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from tableprep.functions.expressions import quoted
from tableprep.operators.columns import with_sql

CONFIG_PREFIX = "spark.tableprep.database."

# Lower and upper bounds of the JDBC partition column.
KeyRange = tuple[int, int]

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The database must be reachable from every executor.

    Attributes:
        address: the JDBC URL without the database name, such as ``jdbc:mysql://host:3306``.
        name: the database name.
        readers: the maximum number of concurrent connections per read.
        options: additional JDBC options, passed through to Spark.
    """

    address: str
    name: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    readers: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Create an instance from the session's ``spark.tableprep.database.*`` settings."""
        address, name = (
            spark.conf.get(CONFIG_PREFIX + key) for key in ("address", "name")
        )
        user, password = (
            spark.conf.get(CONFIG_PREFIX + k, None) for k in ("user", "password")
        )
        readers = int(spark.conf.get(CONFIG_PREFIX + "readers", str(cls.readers)))
        return cls(address, name, user, password, readers)

    @property
    def url(self) -> str:
        """The JDBC URL. It contains no credentials, so it is safe to log or use as a cache key."""
        return f"{self.address.rstrip('/')}/{self.name}"

    def read_table(
        self, spark: SparkSession, table: str, partition_col: str | None
    ) -> DataFrame:
        """Read every row of a table exactly once.

        The read is range-partitioned on the integer column ``partition_col``, with nulls going to
        the first partition. Choose an indexed row ID rather than a skewed key. ``None`` uses a
        single connection, which is only suitable for small tables.
        """
        return self._read(spark, table, partition_col, None)

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        partition_col: str | None,
        bounds: KeyRange | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read its result, partitioned as in ``read_table``.

        Pass approximate ``bounds`` for the partition column to avoid running the query an extra
        time to compute them. Bounds only set the partition stride; they do not filter rows.
        """
        return self._read(
            spark, f"({query.strip().rstrip(';')})", partition_col, bounds
        )

    def span(self, spark: SparkSession, table: str, col_name: str) -> KeyRange:
        """Query the min and max of an integer column, or return ``(0, 0)`` if it has no values."""
        bounds_df = self._select(
            spark, f"MIN({col_name}) AS lowest, MAX({col_name}) AS highest", table
        )
        lower, upper = bounds_df.collect()[0]
        return int(lower or 0), int(upper or 0)

    @property
    def _is_mysql(self) -> bool:
        return self.address.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    def _identifier(self, name: str) -> str:
        return quoted(name) if self._is_mysql else '"' + name.replace('"', '""') + '"'

    def _select(
        self, spark: SparkSession, columns: str, relation: str, **shares
    ) -> DataFrame:
        jdbc_options = {"user": self.user, "password": self.password, **self.options}
        if self._is_mysql:
            # Without cursor fetch, the MySQL driver loads a whole partition into memory at once.
            jdbc_options.setdefault("useCursorFetch", "true")
        return (
            spark.read.format("jdbc")
            .options(
                url=self.url, fetchsize=_FETCH_SIZE, preferTimestampNTZ=True, **shares
            )
            .options(
                **{
                    key: value
                    for key, value in jdbc_options.items()
                    if value is not None
                }
            )
            .option(
                "dbtable",
                f"(SELECT {columns} FROM {relation} source_rows) selected_rows",
            )
            .load()
        )

    def _read(
        self,
        spark: SparkSession,
        relation: str,
        partition_col: str | None,
        bounds: KeyRange | None,
    ) -> DataFrame:
        schema = self._select(spark, "*", relation).schema
        partition_options = {}
        if partition_col is not None:
            key = next(
                (n for n in schema.names if n.lower() == partition_col.lower()), None
            )
            if key is None:
                raise ValueError(
                    f"Cannot split on {partition_col!r}; the columns are {schema.names}"
                )
            lower, upper = bounds or self.span(spark, relation, self._identifier(key))
            partition_options = {
                "partitionColumn": key,
                "lowerBound": lower,
                "upperBound": upper,
                "numPartitions": self.readers,
            }
        # Read timestamps as strings, because JDBC converts them using the client's time zone.
        ts_cols = [f.name for f in schema if isinstance(f.dataType, TimestampNTZType)]
        templates = [
            "CAST({0} AS CHAR(29)) AS {0}" if n in ts_cols else "{0}"
            for n in schema.names
        ]
        columns = [
            t.format(self._identifier(n)) for t, n in zip(templates, schema.names)
        ]
        df = self._select(spark, ", ".join(columns), relation, **partition_options)
        return with_sql(
            df, {n: f"try_cast({quoted(n)} AS timestamp_ntz)" for n in ts_cols}
        )
