"""Run this package's Python code on executors in chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from helpgauge.llm.rows import text_or_empty
from helpgauge.sources.folders import create_workspace

# Intermediate arrays are many times larger than the input text, so Arrow batches are chunked.
CHUNK_SIZE = 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_workspace(spark, "package")
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / zip_name).path)
    _contexts_with_package.add(spark.sparkContext)


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    *inputs: Column,
) -> Column:
    """Apply `func` to `inputs` as Arrow arrays, chunked by the size of the first input."""
    ship_package(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in _iter_chunk_slices(batch.field(0)):
                yield func(*batch[chunk_slice].flatten())

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))(input_struct)


def per_text(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply `func` to the `text` column, treating nulls as empty and replacing invalid UTF-8."""
    return apply_arrow_udf(spark, func, return_type, F.make_valid_utf8(text_or_empty()))


def _iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // CHUNK_SIZE
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))
