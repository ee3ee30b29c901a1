"""Work on whole texts in Arrow batches of bounded size."""
from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handed to a function at once hold about this many bytes; one longer text comes alone.
BATCH_BYTES = 1_000_000


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about ``limit`` bytes."""
    start = total = 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        size = size or 0
        if row > start and total + size > limit:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if batch.num_rows > start:
        yield batch.slice(start)


def with_text_columns(docs: DataFrame, added: str, make: Callable[[list], dict], column: str = "text") -> DataFrame:
    """Adds columns that ``make`` derives from a list of texts.

    ``added`` is a DDL schema.  ``make`` gets texts (``None`` for null) and returns a
    list or Arrow array per added column.  An input column of an added name is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in new.names]
    names = [f.name for f in kept]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(new)
        for batch in batches:
            for part in slices(batch, column):
                made = make(part.column(column).to_pylist())
                columns = [part.column(n) for n in names]
                for field in types:
                    values = made[field.name]
                    columns.append(values if isinstance(values, pa.Array) else pa.array(values, field.type))
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *new.names])

    return docs.select(*[f"`{n}`" for n in names]).mapInArrow(work, StructType([*kept, *new.fields]))
