"""Source table readers, and versioned tables with atomic commits and idempotent batch writes."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableprep.functions.expressions import quoted
from tableprep.operators.columns import nan_as_null
from tableprep.session import create_small_df
from tableprep.sources.versions import CommitLog, version_name

# These options preserve whitespace, quotes, backslashes and line breaks on a round trip.
# Multiline CSV files are not splittable, so the number of records per file is capped.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "250000",
    }
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, a Parquet file or directory named ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a source table, optionally selecting ``columns``, and convert NaN to null."""
    df = spark.read.parquet(table_path(data_dir, name))
    return nan_as_null(df.selectExpr(*map(quoted, columns)) if columns else df)


class VersionedTable:
    """A table of plain Spark output directories, with a commit log that tracks the active ones.

    Writes with a batch ID are idempotent: committed batches are skipped, so a restarted job can
    safely replay them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self._spark = spark
        self._versions = CommitLog(spark, root)
        self._format = file_format
        self._options = FORMAT_OPTIONS.get(file_format, {}) | options

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._versions.latest() is not None

    def last_batch(self) -> int | None:
        """Return the batch ID of the latest commit, if any."""
        return (self._versions.latest() or {}).get("batch")

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot. Any others can be expired."""
        return self._paths(self._current())

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._load(self._current())

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._versions.commit(_build_commit([], None, schema))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Atomically overwrite the table. Readers see the previous snapshot until the commit."""
        self._write(df, [], None, partition_by)

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Idempotently append a batch to an existing table."""
        commit = self._current()
        if not _is_batch_committed(commit, batch_id):
            self._write(df, commit["folders"], batch_id, partition_by)

    def _paths(self, commit: dict) -> list[str]:
        return [f"{self._versions.root}/{name}" for name in _list_version_names(commit)]

    def _current(self) -> dict:
        commit = self._versions.latest()
        if commit is None:
            raise FileNotFoundError(f"No complete table at {self._versions.root}")
        return commit

    def _load(self, commit: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        if not commit["folders"]:
            return create_small_df(self._spark, [], schema)
        reader = (
            self._spark.read.format(self._format)
            .options(**self._options)
            .schema(schema)
        )
        df = reader.load(self._paths(commit))
        return df if df.columns == schema.names else df.to(schema)

    def _write(
        self,
        df: DataFrame,
        retained: list[str],
        batch_id: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        name = self._versions.next_name()
        writer = (
            df.write.format(self._format)
            .options(**self._options)
            .partitionBy(*partition_by)
        )
        writer.save(f"{self._versions.root}/{name}")
        self._versions.commit(
            _build_commit(_append_version(retained, name), batch_id, df.schema), name
        )


def _parse_version_range(entry: str) -> range:
    """Parse a ``folders`` entry, such as ``v000002`` or ``v000002-v000009``, into a range."""
    first, _, last = entry.partition("-")
    return range(int(first[1:]), int((last or first)[1:]) + 1)


def _list_version_names(commit: dict) -> list[str]:
    return [
        version_name(v)
        for entry in commit["folders"]
        for v in _parse_version_range(entry)
    ]


def _append_version(runs: list[str], name: str) -> list[str]:
    """Append a version, extending the last range if contiguous to keep commit files small."""
    if runs and version_name(_parse_version_range(runs[-1]).stop) == name:
        return [
            *runs[:-1],
            f"{version_name(_parse_version_range(runs[-1]).start)}-{name}",
        ]
    return [*runs, name]


def _build_commit(folders: list[str], batch_id: int | None, schema: StructType) -> dict:
    return {
        "folders": folders,
        "batch": batch_id,
        "schema": schema.toNullable().jsonValue(),
    }


def _is_batch_committed(commit: dict, batch_id: int) -> bool:
    return commit["batch"] is not None and batch_id <= commit["batch"]


class CompactingTable(VersionedTable):
    """A versioned table that applies tiered compaction to micro-batches, numbered from 0.

    Every ``fan_in`` batches are compacted into one directory, every ``fan_in`` of those into one
    at the next level, and so on. By default, a million batches occupy at most 75 directories, and
    no row is rewritten more than four times. Compaction moves rows to new files, so the table
    cannot be used as a streaming file source.
    """

    def __init__(self, spark: SparkSession, root: str, fan_in: int = 16):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(spark, root)
        self._fan_in = fan_in

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Idempotently append a batch to an existing table, compacting any full levels."""
        commit = self._current()
        if _is_batch_committed(commit, batch_id):
            return
        versions = _list_version_names(commit)
        full_levels = 0
        while (batch_id + 1) % self._fan_in ** (full_levels + 1) == 0:
            full_levels += 1
        num_retained = max(len(versions) - full_levels * (self._fan_in - 1), 0)
        if to_compact := versions[num_retained:]:
            df = self._load(commit | {"folders": to_compact}).unionByName(df)
        self._write(
            df,
            reduce(_append_version, versions[:num_retained], []),
            batch_id,
            partition_by,
        )


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, updated by upserts.

    ``merge`` reduces existing and new rows to one row per key. Rewriting the table for every batch
    would make small batches as expensive as large ones. Batches are therefore appended as deltas
    and merged at read time, and the table is compacted only once it has ``max_folders`` data
    directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame],
        max_folders: int = 8,
    ):
        super().__init__(spark, root)
        self._merge = merge
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        """Return the current row for each key, merging any pending deltas."""
        commit = self._current()
        df = self._load(commit)
        return self._merge(df) if len(self._paths(commit)) > 1 else df

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch into an existing table. Keys in ``df`` must be unique."""
        commit = self._current()
        if _is_batch_committed(commit, batch_id):
            return
        if len(self._paths(commit)) < self._max_folders:
            self._write(df, commit["folders"], batch_id)
        else:
            self._write(self._merge(df.unionByName(self._load(commit))), [], batch_id)

    def restate(self, df: DataFrame) -> None:
        """Overwrite the table, preserving the last batch ID. Keys in ``df`` must be unique."""
        self._write(df, [], self.last_batch())

    def compact(self) -> DataFrame:
        """Compact pending deltas into one directory that any Parquet reader can use."""
        if len(self.folders()) > 1:
            self.restate(self.read())
        return self.read()
