"""Shared plumbing: columns computed from a text column in Arrow batches, and tables saved between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logtables.session import run_dir

ROWS_PER_SLICE = 512


def append_columns(
    df: DataFrame,
    inputs: list[str],
    added: str,
    start: Callable[[], Callable[..., dict[str, list]]],
    keep_inputs: bool = True,
) -> DataFrame:
    """``df`` with the columns of the DDL ``added``, computed from the ``inputs`` columns.

    ``start()`` runs once per task and returns a function from the input columns (as lists) to one
    list per added column.  Rows are handed over a few hundred at a time, so memory follows the text
    of one slice, not of the partition.  As with ``withColumn``, an existing column with the name of
    an added one (in any case) is replaced.  ``keep_inputs=False`` leaves the inputs out of the result.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in [*new.names, *([] if keep_inputs else inputs)]}
    passed = [name for name in df.columns if name.lower() not in taken]
    table = df.select(*[df[name] for name in passed], *[df[name].alias(f"_input_{k}") for k, name in enumerate(inputs)])
    schema = StructType([*df.select(*[df[name] for name in passed]).schema.fields, *new.fields])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        types = [ARROW_TYPES[field.dataType.simpleString()] for field in new.fields]
        for whole in stream:
            for begin in range(0, whole.num_rows, ROWS_PER_SLICE):
                batch = whole.slice(begin, ROWS_PER_SLICE)
                found = compute(*[batch.column(len(passed) + k).to_pylist() for k in range(len(inputs))])
                columns = [batch.column(k) for k in range(len(passed))]
                columns += [pa.array(found[name], kind) for name, kind in zip(new.names, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*passed, *new.names])

    return table.mapInArrow(run, schema)


ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
