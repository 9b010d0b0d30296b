"""Run this package's NumPy and Arrow code in Spark tasks, on batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tableprep.llm.arrays import slice_by_size
from tableprep.session import new_scratch_path

SLICE_BYTES = 4 << 20
BATCH_BYTES = 10 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        zip_path = new_scratch_path(spark, "code") + ".zip"
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(zip_path)
        fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _shipped_app_ids.add(sc.applicationId)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and, unless already configured, cap the Arrow batch size for long texts."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def _release_arrow_memory[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Release unused Arrow memory after each batch, since an idle worker would retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _text_spans(
    texts: pa.Array, slice_bytes: int, min_row_bytes: int
) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_size(np.maximum(sizes, min_row_bytes), slice_bytes)


def make_broadcast_udf[Model](
    spark: SparkSession,
    model: Model,
    apply: Callable[[Model, Iterable[pa.Array]], Iterator[pa.Array]],
    return_type: pa.DataType,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``apply`` with the model and each task's batches.

    The model is broadcast, so its size must not depend on the data.
    """
    _prepare_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return apply(broadcast_model.value, _release_arrow_memory(batches))

    run.__name__ = apply.__name__
    return F.arrow_udf(run, from_arrow_type(return_type))


def text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES, min_row_bytes: int = 64
) -> Iterator[pa.Array]:
    """Split text batches into slices of ``slice_bytes``, counting at least ``min_row_bytes`` per row.

    An oversized text gets its own slice; individual texts are never split.
    """
    for texts in batches:
        for span in _text_spans(texts, slice_bytes, min_row_bytes):
            yield texts[span]


def map_batches(
    df: DataFrame, apply: Callable[[pa.RecordBatch], dict], schema: pa.Schema
) -> DataFrame:
    """Transform each record batch with ``apply``, which returns a dict of output columns.

    Batches with a ``text`` column are first split as in ``text_slices``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from map(
                apply, row_slices(batch) if "text" in batch.column_names else [batch]
            )

    return map_partitions(df, run, schema)


def row_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a record batch into slices based on the byte size of its ``text`` column."""
    return (batch[span] for span in _text_spans(batch["text"], slice_bytes, 64))


def map_partitions(
    df: DataFrame,
    apply: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Transform each partition with ``apply``, which yields a dict of columns per output batch."""
    _prepare_session(df.sparkSession)

    def run(batches):
        for columns in apply(_release_arrow_memory(batches)):
            yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    apply: Callable[[pa.Table], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Transform each group into the columns ``apply`` returns. Callers must bound the group size."""
    _prepare_session(df.sparkSession)

    def run(group):
        return pa.Table.from_pydict(apply(group), schema)

    return df.groupBy(*keys).applyInArrow(run, from_arrow_schema(schema))
