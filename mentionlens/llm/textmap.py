"""Run numpy code over the texts of a table, batch by batch, with each row's id passed through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[list[str | None]], Mapping[str, Sequence]]) -> DataFrame:
    """``id_col`` and the columns of ``schema``, one row per document.

    ``work`` gets the texts of a batch and returns a sequence per column of
    ``schema``.  Only the two named columns are read, so others may have any name.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = T.StructType.fromDDL(schema).fields
    arrow = to_arrow_schema(T.StructType([rows.schema["id"], *fields]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = work(batch.column(1).to_pylist())
            columns = [pa.array(found[f.name], f.type) for f in list(arrow)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *columns],
                                             names=arrow.names)

    return rows.mapInArrow(run, T.StructType([rows.schema["id"], *fields])).withColumnRenamed("id", id_col)
