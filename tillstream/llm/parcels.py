"""Group many small records by shard, shuffling them through Spark as compressed Arrow payloads.

One Spark row per record of a dozen bytes would cost several times the corpus in disk and CPU.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillstream.llm import arrays
from tillstream.llm.tasks import Batches, map_batches

# With more shards than this, the shuffle runs in several stages to avoid tiny payloads.
FAN_OUT = 2048

_BUFFER_BYTES = 16 << 20
_SCHEMA = "route long, parcel binary"

Producer = Callable[[Batches], Iterator[pa.Table]]


def shuffle_by_shard(
    rows: DataFrame,
    producer: Producer,
    num_shards: int,
    combiner: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Apply ``producer`` to ``rows`` and shuffle its records by ``shard``, for ``read_shards``.

    ``combiner`` runs map-side on the buffered records before each shuffle stage. It sets the
    ``settled`` flag on records that no longer need to reach their shard. These are redistributed
    by ``doc_id``, which keeps hot shards small.

    ``rows`` must be sorted within partitions, so that a task retried after executor loss buffers
    the same records together and routes each one the same way as before.
    """
    fan_out, stride = FAN_OUT, 1
    while stride * fan_out < num_shards:
        stride *= fan_out

    def map_stage(stage_producer: Producer, stride: int, batches: Batches) -> Batches:
        for records in _buffer_tables(stage_producer(batches)):
            if combiner:
                records = _rebalance_settled(
                    combiner(records), num_shards, min(stride * fan_out, num_shards)
                )
            yield _serialize_by_route(records, stride)

    while stride:
        payloads = map_batches(rows, partial(map_stage, producer, stride), _SCHEMA)
        salt = [pmod(xxhash64("parcel"), lit(stride))] if stride > 1 else []
        rows = payloads.repartition("route", *salt).sortWithinPartitions(
            "route", "parcel"
        )
        producer, stride = _deserialize_batches, stride // fan_out
    return rows


def read_shards(batches: Batches) -> Iterator[pa.Table]:
    """Yield one table per shard from a partition of the ``shuffle_by_shard`` output."""
    routed_payloads = (
        zip(batch["route"].to_pylist(), batch["parcel"]) for batch in batches
    )
    for _, group in groupby(chain.from_iterable(routed_payloads), itemgetter(0)):
        yield pa.concat_tables(
            _deserialize_payload(payload) for _, payload in group
        ).combine_chunks()


def replace_columns(records: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return ``records`` with the given columns replaced, preserving the schema."""
    values = [columns.get(name, records[name]) for name in records.column_names]
    return pa.table(values, schema=records.schema)


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _deserialize_batches(batches: Batches) -> Iterator[pa.Table]:
    return (
        _deserialize_payload(payload)
        for batch in batches
        for payload in batch["parcel"]
    )


def _rebalance_settled(records: pa.Table, num_shards: int, group_size: int) -> pa.Table:
    """Redistribute settled records by doc_id hash within their group of ``group_size`` shards."""
    current_shards = records["shard"].to_numpy()
    salt = (
        arrays.mix64(records["doc_id"].to_numpy().view(np.uint64)) % group_size
    ).view(np.int64)
    salted_shards = (current_shards - current_shards % group_size + salt) % num_shards
    return replace_columns(
        records,
        shard=np.where(records["settled"].to_numpy(), salted_shards, current_shards),
    )


def _serialize_by_route(records: pa.Table, stride: int) -> pa.RecordBatch:
    """Serialize records into one compressed payload per ``stride`` consecutive shards."""
    routes = records["shard"].to_numpy().astype(np.int64) // stride
    order = np.argsort(routes.astype(np.min_scalar_type(routes.max())), kind="stable")
    records = records.take(order)
    routes = routes[order]
    route_starts = np.flatnonzero(arrays.mark_run_starts(routes))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, end in zip(route_starts, np.append(route_starts[1:], len(routes))):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"route": routes[route_starts], "parcel": pa.array(payloads, pa.binary())}
    )


def _deserialize_payload(parcel: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel.as_buffer(), options=options).read_all()
