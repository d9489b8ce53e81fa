"""Steps that the operators share: a Python function over Arrow batches, and stored results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from stationlake.sinks.scratch import materialize

# Rows that Spark hands to Python at once. Its own default is ten times as many, which for
# long texts takes hundreds of megabytes in the executor and as much in Python.
ARROW_ROWS = 1000
# Rows whose texts and results a task holds as Python objects at once.
SLICE_ROWS = 500


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, written to the cluster's shared folder and read back.

    Later steps neither compute it again nor depend on the executors that did,
    and its size is known when they are planned.
    """
    limit_batches(frame)
    return materialize(frame, purpose)[0]


def limit_batches(frame: DataFrame) -> None:
    """Sets the session to pass at most ``ARROW_ROWS`` rows at once, or fewer if it does so already."""
    conf, name = frame.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= ARROW_ROWS:
        conf.set(name, ARROW_ROWS)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in parts, since Python needs a multiple of what Arrow does for the same texts.

    After the last one, memory that Arrow no longer uses goes back to the system:
    Spark keeps the worker for later tasks, with all that it holds.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def with_computed(
    frame: DataFrame,
    inputs: list[str],
    results: list[StructField],
    prepare: Callable[[], Callable[..., list[list]]],
) -> DataFrame:
    """The frame with the columns ``results``; one that the frame has already is replaced.

    ``prepare`` runs once in each task and returns the function for its
    batches, which takes the values of the ``inputs`` as lists and returns one
    list per result. Rows are neither dropped nor reordered.
    """
    limit_batches(frame)
    taken = {field.name.lower() for field in results}
    kept = [i for i, field in enumerate(frame.schema.fields) if field.name.lower() not in taken]
    places = [[name.lower() for name in frame.columns].index(name.lower()) for name in inputs]
    schema = StructType([frame.schema.fields[i] for i in kept] + results)
    kinds = [to_arrow_type(field.dataType) for field in results]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in in_slices(batches):
            made = compute(*(batch.column(i).to_pylist() for i in places))
            arrays = [pa.array(values, type=kind) for values, kind in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept] + arrays, names=schema.names
            )

    return frame.mapInArrow(run, schema)
