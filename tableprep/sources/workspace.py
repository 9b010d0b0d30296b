"""Output directory for a job's tables, fitted statistics, reports and checkpoints."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators.encode import OneHotEncoder
from tableprep.operators.explore import Exploration
from tableprep.operators.fitted import Fitted
from tableprep.operators.summary import Summary
from tableprep.session import new_scratch_path, run_concurrently
from tableprep.sources.extracts import ExtractCache
from tableprep.sources.tables import VersionedTable
from tableprep.sources.versions import CommitLog

log = logging.getLogger("tableprep")


class Workspace:
    """A job's output directory. Reuse the same directory to restart or resume the job.

    If ``root`` is omitted, the job starts in a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "job")).rstrip("/")
        if root is None:
            log.info("Writing to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, self.path(name), file_format)

    def extracts(self, file_format: str = "parquet") -> ExtractCache:
        """Return the job's extract cache."""
        return ExtractCache(self.spark, self.path("extracts"), file_format)

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps use the materialized data."""
        table = self.table(name)
        table.replace(df, partition_by)
        return table.read()

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save tables concurrently and return the materialized DataFrames in input order."""
        return run_concurrently(
            self.spark, *[partial(self.save, *entry) for entry in tables.items()]
        )

    def save_splits(self, name: str, df: DataFrame) -> DataFrame:
        """Write the tables ``split=train``, ``split=validate`` and ``split=test`` in one pass."""
        return self.save(name, df, "split")

    def save_summary(self, name: str, summary: Summary) -> Summary:
        """Save each part of a summary as the table ``<name>/<part>``."""
        parts = {f"{name}/{part}": df for part, df in summary._asdict().items()}
        return Summary(*self.save_all(parts))

    def save_exploration(self, name: str, exploration: Exploration) -> Exploration:
        """Report the column roles and save the chart tables as ``<name>/<part>``."""
        self.report("column_roles", exploration.roles._asdict())
        parts = ("univariate", "bivariate", "correlations")
        saved_dfs = self.save_all(
            {f"{name}/{part}": getattr(exploration, part) for part in parts}
        )
        return Exploration(exploration.roles, *saved_dfs)

    def save_fit[T: Fitted](self, name: str, fitted: T) -> T:
        """Save fitted statistics for reuse on other tables and return them."""
        self._documents("fits", name).commit(fitted.to_document())
        return fitted

    def fit_encoder(self, df: DataFrame, columns: Sequence[str]) -> OneHotEncoder:
        """Fit a one-hot encoder, saving its categories to a unique path safe from later refits."""
        return OneHotEncoder.fit(
            df, columns, folder=self.path(f"categories/{uuid.uuid4().hex}")
        )

    def has_fit(self, name: str) -> bool:
        """Return whether fitted statistics have been saved under ``name``."""
        return self._documents("fits", name).latest() is not None

    def load_fit(self, name: str) -> Fitted:
        """Load the latest fitted statistics saved under ``name``."""
        document = self._documents("fits", name).latest()
        if document is None:
            raise FileNotFoundError(f"No fit named {name!r} in {self.root}")
        return Fitted.from_document(document)

    def fit_once[T: Fitted](self, name: str, fit: Callable[[], T]) -> T:
        """Load the saved statistics, fitting and saving them first if none exist."""
        if self._documents("fits", name).latest() is None:
            self.save_fit(name, fit())
        return self.load_fit(name)

    def report(self, name: str, findings: dict) -> None:
        """Log a step's findings and save them as ``reports/<name>``."""
        log.info("%s: %s", name, json.dumps(findings))
        self._documents("reports", name).commit(findings)

    def load_report(self, name: str) -> dict | None:
        """Load the latest report saved under ``name``, or return None if there is none."""
        return self._documents("reports", name).latest()

    def _documents(self, kind: str, name: str) -> CommitLog:
        return CommitLog(self.spark, self.path(f"{kind}/{name}"))
