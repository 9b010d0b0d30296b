"""Configurable input sources for jobs."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableprep.operators.columns import nan_as_null
from tableprep.sources.csv_import import import_csv
from tableprep.sources.database import Database
from tableprep.sources.workspace import Workspace


class Origin(NamedTuple):
    """A data source and its ``fetch`` function. ``address`` identifies it in the extract cache."""

    address: str
    fetch: Callable[[Workspace], DataFrame]

    @classmethod
    def of(cls, spec: "str | Origin") -> "Origin":
        """Parse a source spec: ``parquet:PATH``, ``csv:PATH`` or ``database:TABLE[:COLUMN]``.

        Database connection settings come from the session config. ``COLUMN`` is the integer
        partition column for parallel reads.
        """
        if isinstance(spec, Origin):
            return spec
        scheme, _, location = spec.partition(":")
        if scheme not in _READERS or not location:
            raise ValueError(
                f"A source is one of {list(_READERS)} and a place, not {spec!r}"
            )
        return cls(spec, partial(_READERS[scheme], path=location))

    def extract(
        self,
        workspace: Workspace,
        name: str,
        refresh: bool = False,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Return the workspace's cached extract, fetching it on a cache miss or ``refresh``."""

        def fetch() -> DataFrame:
            return self.fetch(workspace)

        return (
            workspace.extracts(file_format)
            .request(name, self.address, fetch, refresh)
            .rows
        )


def _read_parquet(workspace: Workspace, path: str) -> DataFrame:
    return nan_as_null(workspace.spark.read.parquet(path))


def _read_csv(workspace: Workspace, path: str) -> DataFrame:
    return nan_as_null(import_csv(workspace, path))


def _read_database(workspace: Workspace, path: str) -> DataFrame:
    """Read a database table, lowercasing any all-uppercase column names."""
    spark, (table, _, partition_col) = workspace.spark, path.partition(":")
    df = Database.from_settings(spark).read_table(spark, table, partition_col or None)
    return nan_as_null(df.toDF(*[n.lower() if n.isupper() else n for n in df.columns]))


_READERS = {"parquet": _read_parquet, "csv": _read_csv, "database": _read_database}
