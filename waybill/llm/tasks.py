"""Run vectorised Arrow and NumPy code in Spark tasks, on size-limited batches of text."""

from __future__ import annotations

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import waybill
from waybill import files
from waybill.llm.corpus import text_or_empty
from waybill.workspace import create_scratch_folder

SLICE_BYTES = 2 * 1024**2
_VALUES_PER_CHUNK = 4096
# Spark's default limit suits narrow rows. Text needs a lower one, because the executor and its
# Python worker hold several copies of each batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024**2

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    package_dir = Path(waybill.__file__).parent
    # If the package was imported from an archive, it was already shipped with the application.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = files.join_path(
        create_scratch_folder(spark), f"waybill-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, archive_path))
    _contexts_with_library.add(spark.sparkContext)


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the package and lower the Arrow batch size, unless the session already sets it."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``size`` bytes each. A single text is never split.

    Unused Arrow memory is released after the last slice, because Python workers outlive their tasks.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + size, side="right")
        )
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``size`` bytes in its ``text`` column."""
    return (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["text"], size)
    )


def map_texts(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, producing one ``return_type`` value per row."""
    configure_text_processing(spark)

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(texts[part])
            for texts in batches
            for part in iter_text_slices(texts, size)
        )

    return apply_kernel(text_or_empty())


def flat_map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    kernel: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each ``text`` to zero or more rows, each with its document's ``passthrough_cols``.

    ``kernel`` returns columns: the index of each output row's source text, then those in ``schema``.
    """
    configure_text_processing(docs.sparkSession)
    input_df = docs.select(*passthrough_cols, text_or_empty().alias("text"))
    output_schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size):
            text_indices, *output_columns = kernel(batch["text"])
            passthrough = batch.drop_columns("text").take(
                pa.array(text_indices, pa.int64())
            )
            yield pa.record_batch(
                [*passthrough.columns, *output_columns], schema=arrow_schema
            )

    return input_df.mapInArrow(expand_batches, output_schema)


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``df`` into an array of the given ``shape``; ``accumulate`` adds each batch in place.

    Each task computes a partial sum of its partition. Partial sums are split into chunks, shuffled
    by chunk id (``band``) and merged, so the driver collects a single array regardless of the
    number of tasks.
    """
    configure_text_processing(df.sparkSession)
    length = math.prod(shape)
    num_chunks = -(-length // _VALUES_PER_CHUNK)
    schema = "band bigint, content binary"
    has_text_column = "text" in df.columns

    def serialize_chunks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        contents = pa.array([values.tobytes() for values in sums.values()], pa.binary())
        return pa.record_batch(
            {"band": pa.array(list(sums), pa.int64()), "content": contents}
        )

    def deserialize_chunks(batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for chunk_id, content in zip(batch["band"].to_pylist(), batch["content"]):
                yield chunk_id, np.frombuffer(content.as_buffer())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((num_chunks, _VALUES_PER_CHUNK))
        for batch in split_batches(batches) if has_text_column else batches:
            accumulate(partial_sum.ravel()[:length].reshape(shape), batch)
        yield serialize_chunks(
            {
                chunk_id: values
                for chunk_id, values in enumerate(partial_sum)
                if values.any()
            }
        )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for chunk_id, values in deserialize_chunks(batches):
            sums[chunk_id] = sums.get(chunk_id, 0) + values
        yield serialize_chunks(sums)

    merged_df = (
        df.mapInArrow(sum_partition, schema)
        .repartition("band")
        .mapInArrow(merge_chunks, schema)
    )
    total = np.zeros((num_chunks, _VALUES_PER_CHUNK))
    for chunk_id, values in deserialize_chunks(merged_df.toArrow().to_batches()):
        total[chunk_id] = values
    return total.ravel()[:length].reshape(shape)
