"""Add what a function makes of each text as a column, keeping all others."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rostra.llm.words import slices


def add_from_text(df: DataFrame, text: str, into: str, kind: T.DataType | str,
                  make: Callable[[], Callable[..., pa.Array]], also: str | None = None) -> DataFrame:
    """``df`` with the column ``into``; one of that name is replaced.

    ``make`` is called once in each task and returns the function from an Arrow
    array of texts to as many values; the column ``also`` is passed as well, and left
    out of the result.  Batches hold a few MB of text at most,
    unless a single text is longer.
    """
    df = df.drop(into)
    others = df.drop(also) if also else df
    kind = T.StructType.fromDDL(f"x {kind}")["x"].dataType if isinstance(kind, str) else kind
    schema = T.StructType([*others.schema.fields, T.StructField(into, kind)])

    def run(batches):
        values = make()
        for batch in batches:
            for part in slices(batch, text):
                columns = dict(zip(part.schema.names, part.columns))
                given = [columns[text]] + ([columns.pop(also)] if also else [])
                columns[into] = values(*given)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return df.mapInArrow(run, schema)
