"""Run a function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_ROWS = 256


def map_texts(
    frame: DataFrame,
    columns: str | list[str],
    fields: str,
    function: Callable[..., Iterable[tuple]],
    keep: list[str],
) -> DataFrame:
    """One output row per input row: the `keep` columns unchanged, then `fields`.

    `function` takes one list of values for each name in `columns` and yields
    a tuple of field values per row. Rows stream through in small slices, so
    memory depends on the longest texts, not on the table. Columns that are
    not named are never read; they may have any name.
    """
    columns = [columns] if isinstance(columns, str) else columns
    read = list(dict.fromkeys([*keep, *columns]))
    made = StructType.fromDDL(fields)
    schema = StructType([frame.schema[c] for c in keep] + made.fields)
    types = [to_arrow_type(f.dataType) for f in made.fields]
    names = schema.fieldNames()
    at = [read.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = list(function(*(part.column(i).to_pylist() for i in at)))
                new = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *new], names=names)

    return frame.select(*(F.col(f"`{c}`") for c in read)).mapInArrow(run, schema)


def numbered(frame: DataFrame, *columns: str) -> tuple[DataFrame, ...]:
    """The frame with columns c0, c1, ... and the new names of some of them.

    Operators that return whole rows work on these names, so no column of the
    caller can clash with one of theirs; `toDF(*frame.columns)` restores them.
    """
    names = [f"c{i}" for i in range(len(frame.columns))]
    return frame.toDF(*names), *(names[frame.columns.index(c)] for c in columns)
