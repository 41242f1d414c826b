"""Connected components kernel that runs on executors over Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``node_id, label`` independently for each chunk of about ``chunk_size`` edges.

    Input columns are ``src, dst, src_rank, dst_rank``. Each node is labelled with the lowest-ranked
    node in its connected component within the chunk.
    """
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += len(batch)
        if num_edges >= chunk_size:
            yield _label_components(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _label_components(pa.Table.from_batches(chunk))


def _label_components(edges: pa.Table) -> pa.RecordBatch:
    src, dst, src_rank, dst_rank = (column.to_numpy() for column in edges.columns)
    node_ids, first_indices, inverse = np.unique(
        np.hstack([src, dst]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.hstack([src_rank, dst_rank])[first_indices])
    src_roots, dst_roots = np.argsort(rank_order)[inverse].reshape(2, -1)

    parent = np.arange(len(node_ids))
    while len(src_roots):
        np.minimum.at(
            parent, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        is_unmerged = parent[src_roots] != parent[dst_roots]
        src_roots = parent[src_roots[is_unmerged]]
        dst_roots = parent[dst_roots[is_unmerged]]
    return pa.record_batch(
        {"node_id": node_ids[rank_order], "label": node_ids[rank_order[parent]]}
    )
