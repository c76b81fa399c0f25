"""Use a distributed sort to produce a few large sorted partitions, such as export files."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

_RUN_SCHEMA = "part INT, slice INT, run INT, rows BINARY"
_RUN_ARROW_SCHEMA = pa.schema(
    {"part": "int32", "slice": "int32", "run": "int32", "rows": "binary"}
)


def repartition_sorted(
    df: DataFrame, num_partitions: int, order: Sequence[str]
) -> DataFrame:
    """Repartition into ``num_partitions`` partitions of roughly equal size, each sorted by ``order``.

    The data is globally sorted and split into compressed runs, which are distributed round-robin. Each
    output task then only has to order and concatenate its runs. The remaining columns are used as
    tiebreakers, so a retried task produces the same runs.
    """

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        run_index = 0
        for batch in batches:
            num_runs = min(num_partitions, len(batch))
            for i in range(num_runs):
                run = batch[
                    i * len(batch) // num_runs : (i + 1) * len(batch) // num_runs
                ]
                yield pa.record_batch(
                    [
                        [(partition_id + run_index) % num_partitions],
                        [partition_id],
                        [run_index],
                        [_serialize_run(run)],
                    ],
                    schema=_RUN_ARROW_SCHEMA,
                )
                run_index += 1

    sorted_df = df.orderBy(*order, *[name for name in df.columns if name not in order])
    runs = sorted_df.mapInArrow(split_into_runs, _RUN_SCHEMA).repartitionById(
        num_partitions, "part"
    )
    return runs.sortWithinPartitions("slice", "run").mapInArrow(
        _deserialize_runs, df.schema
    )


def _serialize_run(run: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, run.schema, options=options) as writer:
        writer.write_batch(run)
    return sink.getvalue().to_pybytes()


def _deserialize_runs(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in runs:
        for serialized_run in batch["rows"]:
            yield from pa.ipc.open_stream(serialized_run.as_py())
