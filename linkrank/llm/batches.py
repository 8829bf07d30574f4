"""Shared plumbing: per-batch column functions and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkrank.session import scratch_path


def add_columns(df: DataFrame, fn: Callable[[pa.RecordBatch], list], fields: str, sized: str = "") -> DataFrame:
    """``df`` with the columns of the DDL string ``fields``, computed by ``fn`` per Arrow batch.

    ``fn`` returns one Arrow array (or list of values) per field.  Columns of
    ``df`` that already have such a name are replaced, whatever their case.
    ``sized`` names the column whose bytes bound a batch, for long texts.
    """
    new = T._parse_datatype_string(fields)
    taken = {f.name.lower() for f in new.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches):
        for batch in parts(batches, sized) if sized else batches:
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays(
                columns + [x if isinstance(x, pa.Array) else pa.array(x) for x in fn(batch)],
                names=names + [f.name for f in new.fields],
            )

    return df.mapInArrow(run, T.StructType(kept + new.fields))


def parts(batches, column: str, most: int = 8 << 20):
    """Cut Arrow batches so that each part's ``column`` has about ``most`` bytes, or one row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column's values as UTF-8 bytes; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The written rows are fixed: later steps see the same rows and the same
    partitioning however often they are read, also after an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
