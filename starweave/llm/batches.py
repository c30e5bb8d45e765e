"""Arrow helpers: run a function over batches of rows and append what it finds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Bytes of text that one step of array work holds at once.
BLOCK_BYTES = 1 << 20


def append_struct(docs: DataFrame, column: str, fields: str,
                  make: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """``docs`` with a struct column computed per Arrow batch.

    ``make`` runs once per task (load tables there) and returns a function from
    a batch to one sequence per field.  A column of the same name is replaced.
    """
    docs = docs.drop(column)
    kind = _parse_datatype_string(fields)
    schema = StructType([*docs.schema.fields]).add(column, kind)
    arrow = to_arrow_schema(kind)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in found:
            if batch.num_rows:
                work = work or make()
                values = work(batch)
                arrays = [pa.array(values[f.name], type=f.type) for f in arrow]
                made = pa.StructArray.from_arrays(arrays, fields=list(arrow))
                yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, column])

    return docs.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A text column of a batch; null is read as the empty text."""
    return pc.fill_null(batch.column(column), "")


def text_blocks(array: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most`` bytes: first row, end row, their bytes, offsets.

    A text longer than ``most`` is a run by itself; no text is cut.
    """
    array = array.cast(pa.large_binary())
    _, where, data = array.buffers()
    offsets = np.frombuffer(where, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(array):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def text_digest(column: str = "text") -> F.Column:
    """A 16-byte digest that names a text, so equal texts share one key."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit("")).cast("binary")))
