"""Cache extracts so that slow or remote sources are queried only once."""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.expressions import column
from tableprep.operators.columns import text_columns
from tableprep.sources.tables import VersionedTable

# CSV has no null, so extracts write this marker and escape colliding strings with a backslash.
_NULL_MARKER = r"\N"
_ESCAPE_NULL_MARKER = (r"\A(\\+N)\z", r"\\$1")
_UNESCAPE_NULL_MARKER = (r"\A\\(\\+N)\z", "$1")


class Extract(NamedTuple):
    """The rows extracted from a source, and whether the request was a cache hit."""

    rows: DataFrame
    from_cache: bool


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    return df.withColumns(
        {
            name: F.regexp_replace(column(name), pattern, replacement)
            for name in text_columns(df)
        }
    )


class ExtractCache:
    """A cache of Parquet or CSV extracts under a root directory. Entries never expire."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self._spark = spark
        self._root = root.rstrip("/")
        self._format = file_format

    def path(self, name: str, source: str) -> str:
        """Return the extract's directory. ``source`` is its source address or query."""
        digest = hashlib.sha256(source.encode()).hexdigest()[:16]
        return f"{self._root}/{name}-{digest}.{self._format}"

    def request(
        self,
        name: str,
        source: str,
        fetch: Callable[[], DataFrame],
        refresh: bool = False,
    ) -> Extract:
        """Return the cached extract, populating it with ``fetch`` on a cache miss or ``refresh``.

        Rows are always read back from the cached files, so hits and misses give identical results.
        """
        is_csv = self._format == "csv"
        options = {"nullValue": _NULL_MARKER} if is_csv else {}
        table = VersionedTable(
            self._spark, self.path(name, source), self._format, **options
        )
        from_cache = not refresh and table.exists()
        if not from_cache:
            table.replace(
                _replace_in_string_columns(fetch(), *_ESCAPE_NULL_MARKER)
                if is_csv
                else fetch()
            )
        df = (
            _replace_in_string_columns(table.read(), *_UNESCAPE_NULL_MARKER)
            if is_csv
            else table.read()
        )
        return Extract(df, from_cache)
