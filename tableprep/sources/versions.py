"""A versioned commit log stored on any Hadoop-compatible file system."""

import json
import re
from functools import partial

from pyspark.sql import SparkSession

_ENTRY_PATTERN = re.compile(r"/v([0-9]+)([.a-z]*)(?:,|}\Z)")


def version_name(version: int) -> str:
    """Return the name of a version's data directory, which is also its commit file's stem."""
    return f"v{version:06d}"


class CommitLog:
    """An append-only log of commit files (``v000001.json``, ...), of which the latest is current.

    Each commit is published by a single rename after its data has been written. An interrupted
    write therefore leaves the previous commit current, and nothing is ever deleted or overwritten.
    Concurrent writers are not supported. The directory is listed only once; version numbers are
    contiguous, so newer versions are then discovered by probing for the next number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._used: int | None = None
        self._committed = 0

    def _entries(self) -> list[tuple[int, str]]:
        """List the version and suffix of every commit, data directory and incomplete write."""
        root = self._path(self.root)
        if not self._files.exists(root):
            return []
        # Fetch the listing as one string to avoid several Py4J round trips per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(root)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return [
            (int(version), suffix)
            for version, suffix in _ENTRY_PATTERN.findall(listing)
        ]

    def _exists(self, version: int, suffix: str) -> bool:
        return self._files.exists(
            self._path(f"{self.root}/{version_name(version)}{suffix}")
        )

    def _catch_up(self) -> None:
        """Refresh the highest used and highest committed version numbers."""
        if self._used is None:
            entries = self._entries()
            self._used = max((version for version, _ in entries), default=0)
            self._committed = max(
                (v for v, suffix in entries if suffix == ".json"), default=0
            )
            return
        while any(
            self._exists(self._used + 1, suffix)
            for suffix in ("", ".json", ".json.draft")
        ):
            self._used += 1
        newer = (
            v
            for v in range(self._used, self._committed, -1)
            if self._exists(v, ".json")
        )
        self._committed = next(newer, self._committed)

    def next_name(self) -> str:
        """Return the next unused version name, skipping any left by incomplete writes."""
        self._catch_up()
        return version_name(self._used + 1)

    def latest(self) -> dict | None:
        """Return the latest commit's metadata, or ``None`` if there are no commits."""
        self._catch_up()
        if not self._committed:
            return None
        stream = self._files.open(
            self._path(f"{self.root}/{version_name(self._committed)}.json")
        )
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def commit(self, metadata: dict, name: str | None = None) -> None:
        """Commit ``metadata`` as version ``name``, defaulting to the next unused version."""
        path = f"{self.root}/{name or self.next_name()}.json"
        temp_path = self._path(f"{path}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(metadata, indent=1).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(path)):
            raise OSError(f"Could not commit {path}")
