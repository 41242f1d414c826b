"""Request/reply shuffles that batch many small records into compressed messages (parcels).

One Spark row per word or word pair takes several times the space of the text. Instead, an *owner*,
such as a block of documents, hash-partitions its records into *buckets* and sends each bucket one
message of compressed columns. Spark groups the messages by bucket. Each bucket replies with one
result per record, and Spark groups the replies by owner.

Owners deduplicate their keys before sending, which avoids hot keys. The bucket count is derived
from the measured record count, which bounds the size of every group.

The numbers of owners and buckets both grow with the corpus, so an all-to-all exchange would degrade
to single-record messages. Above a few hundred buckets, messages are therefore routed through
*relays*. An owner sends one message per group of sqrt(buckets) buckets, and a relay merges the
messages of many owners and repartitions their records by destination bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod, xxhash64

from cinetally.llm.common.arrays import downcast_unsigned, lengths_to_offsets
from cinetally.llm.common.packing import Columns, pack, unpack

SCHEMA = "bucket bigint, owner bigint, payload binary"

MOST_DIRECT_BUCKETS = 512

_PLACE_IN_RUN = "place_in_run"


def rows(buckets: Sequence, owners: Sequence, payloads: Sequence[bytes]) -> pa.Table:
    """Build an Arrow table of messages that conforms to :data:`SCHEMA`."""
    schema = pa.schema(
        {"bucket": pa.int64(), "owner": pa.int64(), "payload": pa.binary()}
    )
    return pa.table([buckets, owners, payloads], schema)


def build_state_row(source: pa.Table, columns: Columns, **totals: float) -> pa.Table:
    """Build a state row for the bucket of ``source``, with a null owner and ``totals`` columns."""
    row = rows(source["bucket"][:1], [None], [pack(columns)])
    for name, total in totals.items():
        row = row.append_column(name, [[total]])
    return row


def send(
    owner: int, bucket_ids: np.ndarray, records: Columns, buckets: int
) -> pa.Table:
    """Partition an owner's records into messages by ``bucket_ids``, each less than ``buckets``."""
    if (group_size := _relay_group_size(buckets)) == 1:
        return _partition_records(owner, bucket_ids, records)
    return _partition_records(
        owner,
        bucket_ids // group_size,
        records | {_PLACE_IN_RUN: bucket_ids % group_size},
    )


def route_requests(requests: DataFrame, buckets: int) -> DataFrame:
    """Route the owners' ``requests`` to their destination buckets, through relays if needed."""
    if (group_size := _relay_group_size(buckets)) == 1:
        return requests
    return _group_by_relay(requests, group_size).applyInArrow(
        lambda parcels: _forward_requests(group_size, parcels), SCHEMA
    )


def route_replies(requests: DataFrame, replies: DataFrame, buckets: int) -> DataFrame:
    """Route the buckets' replies to :func:`route_requests` messages back to the owners."""
    if (group_size := _relay_group_size(buckets)) == 1:
        return replies
    return (
        _group_by_relay(requests, group_size)
        .cogroup(replies.groupBy("owner"))
        .applyInArrow(_forward_replies, SCHEMA)
    )


def _relay_group_size(buckets: int) -> int:
    return 1 if buckets <= MOST_DIRECT_BUCKETS else math.isqrt(buckets)


def _group_by_relay(requests: DataFrame, group_size: int) -> GroupedData:
    """Group requests by relay.

    Each bucket group has as many relays as buckets, so a relay holds as many records as a bucket.
    """
    relay = col("bucket") * group_size + pmod(xxhash64("owner"), group_size)
    return requests.withColumn("relay", relay).groupBy("relay")


def _forward_requests(group_size: int, parcels: pa.Table) -> pa.Table:
    records, _ = unpack_messages(parcels.sort_by("owner"))
    bucket_ids = parcels["bucket"][0].as_py() * group_size + records.pop(_PLACE_IN_RUN)
    return _partition_records(parcels["relay"][0].as_py(), bucket_ids, records)


def _forward_replies(parcels: pa.Table, replies: pa.Table) -> pa.Table:
    parcels = parcels.sort_by("owner")
    records, sizes = unpack_messages(parcels)
    return build_replies(
        parcels, sizes, _restore_request_order(replies, records[_PLACE_IN_RUN])
    )


def _partition_records(
    owner: int, bucket_ids: np.ndarray, records: Columns
) -> pa.Table:
    order = _argsort_by_bucket(bucket_ids)
    sorted_records = {name: values.take(order) for name, values in records.items()}
    nonempty_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    return rows(
        nonempty_buckets,
        [owner] * len(nonempty_buckets),
        _pack_slices(sorted_records, sizes),
    )


def unpack_messages(parcels: pa.Table) -> tuple[Columns, np.ndarray]:
    """Return the concatenated records of all messages and the record count of each message.

    Numeric columns missing from some messages are filled with zeros.
    """
    messages = [unpack(payload.as_py()) for payload in parcels["payload"]]
    sizes = np.array([len(next(iter(message.values()))) for message in messages])
    records = {}
    for name in dict.fromkeys(chain.from_iterable(messages)):
        chunks = [
            x[name] if name in x else np.zeros(n, np.int64)
            for x, n in zip(messages, sizes)
        ]
        records[name] = (
            pa.concat_arrays if isinstance(chunks[0], pa.Array) else np.hstack
        )(chunks)
    return records, sizes


def merge_state_columns(state: pa.Table) -> Columns:
    """Unpack and merge state rows that hold different columns of the same records."""
    return dict(
        chain.from_iterable(unpack(row.as_py()).items() for row in state["payload"])
    )


def build_replies(parcels: pa.Table, sizes: np.ndarray, results: Columns) -> pa.Table:
    """Build replies to ``parcels``, given one result per record from :func:`unpack_messages`."""
    return rows(parcels["bucket"], parcels["owner"], _pack_slices(results, sizes))


def gather_replies(replies: pa.Table, bucket_ids: np.ndarray, buckets: int) -> Columns:
    """Return an owner's results in the order of the records it passed to :func:`send`."""
    return _restore_request_order(replies, bucket_ids // _relay_group_size(buckets))


def _restore_request_order(replies: pa.Table, bucket_ids: np.ndarray) -> Columns:
    results, sizes = unpack_messages(replies.sort_by("bucket"))
    if sizes.sum() != len(bucket_ids):
        raise RuntimeError(
            f"{len(bucket_ids)} records were sent, but {sizes.sum()} answered"
        )
    inverse_order = np.empty(len(bucket_ids), np.int64)
    inverse_order[_argsort_by_bucket(bucket_ids)] = np.arange(len(bucket_ids))
    return {name: values.take(inverse_order) for name, values in results.items()}


def _argsort_by_bucket(buckets: np.ndarray) -> np.ndarray:
    return np.argsort(downcast_unsigned(buckets), kind="stable")


def _pack_slices(records: Columns, sizes: np.ndarray) -> list[bytes]:
    offsets = lengths_to_offsets(sizes).tolist()
    return [
        pack({name: values[start:end] for name, values in records.items()})
        for start, end in zip(offsets, offsets[1:])
    ]


def lookup_in_buckets(
    state: DataFrame,
    requests: DataFrame,
    buckets: int,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``handler`` to each bucket's ``state`` and ``requests``, and route the replies back."""
    return route_replies(
        requests,
        cogroup_apply(state, route_requests(requests, buckets), "bucket", handler),
        buckets,
    )


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = SCHEMA,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``key`` and apply ``func`` to each pair of groups."""
    grouped = left.groupBy(key).cogroup(right.groupBy(key))
    return grouped.applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )
