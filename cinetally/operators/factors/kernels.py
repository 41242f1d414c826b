"""Dense linear algebra kernels that run on executors over Arrow batches."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that each score matrix takes 1 MB and fits in the CPU cache.
_QUERY_BATCH_SIZE = 512
_TARGET_BATCH_SIZE = 256


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _to_list_array(matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), matrix[mask])


def solve_symmetric(upper_triangles: pa.Array, right_sides: pa.Array) -> pa.Array:
    """Solve one symmetric linear system per row, given its upper triangle in row-major order."""
    rhs = _to_matrix(right_sides)
    num_systems, dim = rhs.shape
    rows, columns = np.triu_indices(dim)
    lhs = np.empty((num_systems, dim, dim))
    lhs[:, rows, columns] = lhs[:, columns, rows] = _to_matrix(upper_triangles)
    solutions = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0].astype(np.float32)
    return _to_list_array(solutions, np.ones(solutions.shape, bool))


def top_k_in_tile(query_side: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    """Return ``query_id, target_ids, scores`` for the top ``k`` dot products of each query.

    Both tables store vectors as ``id, factors``. ``query_side`` also contains exclusion rows, which
    have no factors and whose ``excluded`` column identifies a target to skip for that query.
    """
    queries = query_side.filter(query_side["excluded"].is_null())
    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), -np.inf)
    if len(queries) and len(targets):
        query_matrix = _to_matrix(queries["factors"])
        target_matrix = _to_matrix(targets["factors"])
        norm_order = np.argsort(-np.linalg.norm(target_matrix, axis=1))
        target_matrix = target_matrix[norm_order]
        target_ids = targets["id"].to_numpy()[norm_order]
        excluded_rows, excluded_cols = _get_excluded_indices(
            query_side, queries["id"], target_ids
        )
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            in_batch = slice(*np.searchsorted(excluded_rows, [batch.start, batch.stop]))
            top_indices, top_scores[batch] = _scan_top_k(
                query_matrix[batch],
                target_matrix,
                excluded_rows[in_batch] - start,
                excluded_cols[in_batch],
                k,
            )
            top_ids[batch] = target_ids[top_indices]
    has_match = top_scores > -np.inf
    columns = [
        queries["id"],
        _to_list_array(top_ids, has_match),
        _to_list_array(top_scores, has_match),
    ]
    return pa.table(columns, names=["query_id", "target_ids", "scores"])


def _get_excluded_indices(
    query_side: pa.Table, query_ids: pa.ChunkedArray, target_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the query and target indices of the exclusions, sorted by query index.

    Exclusions whose query or target vector is missing are dropped.
    """
    indices = {
        "row": pc.index_in(query_side["id"], query_ids),
        "place": pc.index_in(query_side["excluded"], pa.array(target_ids)),
    }
    return [
        column.to_numpy()
        for column in pa.table(indices).drop_null().sort_by("row").columns
    ]


def _scan_top_k(
    queries: np.ndarray,
    targets: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_cols: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Scan targets sorted by descending norm, pruning each query once its top ``k`` is final.

    A dot product is at most the product of the norms (Cauchy-Schwarz), so once a query's k-th best
    score reaches that bound, no later target can improve its result.
    """
    excluded_chunk_starts = excluded_cols - excluded_cols % _TARGET_BATCH_SIZE
    query_norms = np.linalg.norm(queries, axis=1)
    top_indices = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), -np.inf)
    for start in range(0, len(targets), _TARGET_BATCH_SIZE):
        chunk = targets[start : start + _TARGET_BATCH_SIZE]
        thresholds = top_scores.min(axis=1)
        is_active = thresholds < query_norms * np.linalg.norm(chunk[0])
        rows = np.flatnonzero(is_active)
        if not len(rows):
            break
        chunk_scores = queries[rows] @ chunk.T
        in_chunk = is_active[excluded_rows] & (excluded_chunk_starts == start)
        chunk_scores[
            np.searchsorted(rows, excluded_rows[in_chunk]),
            excluded_cols[in_chunk] - start,
        ] = -np.inf

        is_improved = chunk_scores.max(axis=1) > thresholds[rows]
        rows = rows[is_improved]
        candidate_scores = np.hstack([top_scores[rows], chunk_scores[is_improved]])
        selected = np.argpartition(candidate_scores, -k, axis=1)[:, -k:]
        previous_indices = np.take_along_axis(
            top_indices[rows], selected.clip(max=k - 1), axis=1
        )
        top_indices[rows] = np.where(
            selected < k, previous_indices, selected - k + start
        )
        top_scores[rows] = np.take_along_axis(candidate_scores, selected, axis=1)
    score_order = np.argsort(-top_scores, axis=1)
    return np.take_along_axis(top_indices, score_order, 1), np.take_along_axis(
        top_scores, score_order, 1
    )
