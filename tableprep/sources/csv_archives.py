"""Restore CSV files from an archive table of ``file_name``, ``line_no`` and ``line_text``.

Each file is written as a directory of part files that each repeat the header, so no single task
has to write a very large file. Directories are named by a hash of the file name, because the name
itself may contain arbitrary characters.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tableprep.operators.joins import lookup_join
from tableprep.sources.csv_files import read_lines
from tableprep.sources.tables import VersionedTable

LINES_PER_PART = 250_000

_LINE_BREAK = r"[\r\n]"
_DIGEST = "sha2(file_name, 256) AS digest"
_DIGEST_IN_PATH = "left(substring_index(_metadata.file_path, '/digest=', -1), 64)"


def get_archive_records(archive_df: DataFrame) -> DataFrame:
    """Return the archive's data records as ``file_name``, ``line_no`` and ``line``.

    Headers (line 0), empty lines and lines that contain a line break are excluded.
    """
    text = F.col("line_text")
    records = archive_df.filter(
        (F.col("line_no") > 0) & (text != "") & ~text.rlike(_LINE_BREAK)
    )
    return records.select("file_name", "line_no", text.alias("line"))


@dataclass(frozen=True)
class RestoredFiles:
    """CSV files restored from an archive.

    Attributes:
        files: the ``text``-format table that holds the part files.
        archive: the source archive, used to look up the original file names.
    """

    files: VersionedTable
    archive: DataFrame

    def _pattern(self) -> str:
        """Return a glob of all committed directories, since a stream accepts only one path."""
        roots, _, names = zip(*(path.rpartition("/") for path in self.files.folders()))
        return f"{roots[0]}/{{{','.join(names)}}}"

    def count_parts(self) -> int:
        """Return the number of committed part files."""
        reader = self.archive.sparkSession.read
        return len(reader.text(self._pattern(), recursiveFileLookup=True).inputFiles())

    def lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the part files with ``csv_files.read_lines``, restoring the original file names."""
        recursive_reader = reader.option("recursiveFileLookup", True)
        lines = read_lines(recursive_reader, self._pattern(), _DIGEST_IN_PATH)
        names = (
            self.archive.select("file_name").distinct().selectExpr("file_name", _DIGEST)
        )
        by_digest = lines.withColumnRenamed("file_name", "digest")
        digests = self.archive.selectExpr(_DIGEST)
        return lookup_join(by_digest, names, ["digest"], keys_from=digests).select(
            *lines.columns
        )


def _split_into_parts(
    lines: DataFrame, archive_df: DataFrame, lines_per_part: int
) -> DataFrame:
    """Split records into sorted parts, each starting with its file's header from ``archive_df``."""
    part = F.expr(f"line_no DIV {lines_per_part} AS part")
    headers = archive_df.filter("line_no = 0").select(
        "file_name", F.regexp_replace("line_text", _LINE_BREAK, " ").alias("line")
    )
    part_headers = (
        lines.select("file_name", part).distinct().join(headers, "file_name", "left")
    )
    return (
        get_archive_records(lines)
        .select("*", part)
        .unionByName(part_headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .selectExpr("coalesce(line, '') AS value", _DIGEST, "part", "line_no")
        .sortWithinPartitions("digest", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
    )


def restore_files(
    archive_df: DataFrame, files: VersionedTable, lines_per_part: int = LINES_PER_PART
) -> RestoredFiles:
    """Restore the full archive, replacing the contents of ``files``."""
    files.replace(
        _split_into_parts(archive_df, archive_df, lines_per_part), ["digest", "part"]
    )
    return RestoredFiles(files, archive_df)


def restore_new_lines(
    archive_df: DataFrame, files: VersionedTable, staging_table: VersionedTable
) -> RestoredFiles:
    """Incrementally append unprocessed archive lines as new part files, exactly once.

    New lines are first written to ``staging_table`` as a numbered batch (the ``delivery`` column),
    so an interrupted run replays the same lines on restart.
    """
    staging_table.create(archive_df.withColumn("delivery", F.lit(0)).schema)
    batch_id = (files.last_batch() or 0) + 1
    new_lines = archive_df.join(
        staging_table.read(), ["file_name", "line_no"], "left_anti"
    )
    is_replay = staging_table.last_batch() == batch_id
    staging_table.append(new_lines.withColumn("delivery", F.lit(batch_id)), batch_id)

    staged = staging_table.read()
    parts = _split_into_parts(
        staged.filter(F.col("delivery") == batch_id), staged, LINES_PER_PART
    )
    files.create(parts.schema)
    files.append(parts, batch_id, ["digest", "part"])
    if is_replay:
        return restore_new_lines(archive_df, files, staging_table)
    return RestoredFiles(files, staged)
