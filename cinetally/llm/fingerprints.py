"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of a set's ``k`` smallest hashes. The bottom k of two combined sketches
are both the sketch of the union and a uniform sample of it. Sketches are therefore mergeable and
support estimates of resemblance and containment (Broder, "On the resemblance and containment of
documents", 1997) and of the distinct shingle count (Beyer et al., "On synopses for distinct-value
estimation under multiset operations", 2007). The estimates are exact below ``k`` shingles.

All operations except :func:`compute_sketch` are native column expressions. A null sketch produces a
null result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    dense_rank,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from cinetally.llm.common import words
from cinetally.llm.common.arrays import to_list_array
from cinetally.llm.common.batches import map_text_batches

DEFAULT_SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = 2.0**63


def compute_sketch(
    text: Column | str, k: int = DEFAULT_SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of all word shingles in a text, ignoring ASCII case and whitespace.

    A text shorter than one shingle forms a single shingle. Null or blank text has an empty sketch.
    """
    return map_text_batches(
        text, partial(_sketch_texts, k, shingle_words), "array<bigint>"
    )


def _sketch_texts(k: int, shingle_words: int, texts: pa.Array) -> pa.Array:
    hash_sets = words.shingle_hashes(words.split(pc.ascii_lower(texts)), shingle_words)
    bottom_k = [hashes[:k] for hashes in hash_sets]
    return to_list_array(
        (np.concatenate(bottom_k) >> 1).astype(np.int64), list(map(len, bottom_k))
    )


def merge(one: Column, other: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets.

    Merging the sketches of a text's chunks gives the sketch of the full text, provided that the
    chunks overlap by ``shingle_words - 1`` words.
    """
    return F.slice(sort_array(array_union(one, other)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, key: str, k: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Return ``key, sketch`` with one merged sketch per key, including the null key.

    Each task keeps only the ``k`` smallest hashes per key before the shuffle.
    """
    hashes = sketches.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    )
    rank = dense_rank().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(col("rank") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )


def resemblance(one: Column, other: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Returns 1 if both are empty."""
    sample = merge(one, other, k)
    return _sample_fraction(
        array_intersect(sample, array_intersect(one, other)), sample, 1.0
    )


def containment(part: Column, whole: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``part``'s set that is contained in ``whole``'s set.

    Returns 1 if ``part`` is empty, and null if ``whole`` is so much larger that none of ``part``'s
    hashes fall within the range of its sketch.
    """
    in_range = F.filter(
        part, lambda value: coalesce(value <= get(whole, k - 1), lit(True))
    )
    intersection = array_intersect(in_range, whole)
    return _sample_fraction(intersection, in_range, when(array_size(part) == 0, 1.0))


def _sample_fraction(
    subset: Column, sample: Column, if_empty: Column | float
) -> Column:
    sample_size = array_size(sample)
    return when(sample_size > 0, array_size(subset) / sample_size).when(
        subset.isNotNull(), if_empty
    )


def estimate_distinct_count(sketch: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Estimate a set's cardinality, with a relative standard error of about 1 / sqrt(k)."""
    estimate = (k - 1) * _HASH_RANGE / (get(sketch, k - 1) + 1.0)
    return coalesce(estimate, array_size(sketch).cast("double"))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(array_join(transform(sketch, lambda x: lpad(F.hex(x), 16, "0")), ""))


def from_text(text: Column) -> Column:
    """Decode a sketch from a hex string; the inverse of :func:`sketch_to_hex`."""
    hex_hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hex_hashes, lambda x: conv(x, 16, 10).cast("bigint"))


def fingerprint_documents(
    documents: DataFrame,
    k: int = DEFAULT_SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id, sketch, distinct_shingles`` for each input row, without a shuffle."""
    sketches = documents.select(
        "doc_id", compute_sketch("text", k, shingle_words).alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", estimate_distinct_count(col("sketch"), k)
    )
