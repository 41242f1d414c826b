"""Benchmark decontamination using spaced seeds, implemented in pure Spark SQL.

A document overlaps a benchmark item if at least 13 of 16 consecutive words match in an ungapped
alignment. Shorter items must match in 80% of their words, and items under eight words must match
exactly. Case, punctuation and whitespace are ignored. An item under five words is a *phrase*: its
matches are reported, but are indistinguishable from ordinary language and do not mark a document as
contaminated.

A seed is the hash of the words at a mask's 1 positions; words at its 0 positions may differ (Ma,
Tromp and Li, "PatternHunter", 2002). The masks below form a lossless family: every qualifying
overlap has at least one matching seed. Joining on seeds produces candidate regions, which are then
verified word by word. A phrase has a single seed that covers all of its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cinetally.llm.common.documents import (
    document_key,
    to_keyed_rows,
    bind_once,
    whole_text,
    with_excerpts,
)
from cinetally.operators.partitioning import (
    join_dimension,
    sized_for_join,
    repartition_if_small,
)
from cinetally.storage.scratch import store

SEED_MASKS = ("11111", "110111", "11001011")
WINDOW_WORDS = 16
MIN_MATCH_PERCENT = 80

# Shorter items must match exactly, as fuzzy matches are indistinguishable from ordinary language.
MIN_ITEM_WORDS = 8
MAX_PHRASE_WORDS = 4

# Kana and Han are written without spaces, so each character is treated as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
_BLOOM_SLOT_BITS = 20


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id, item_id, first_word, last_word, matched_words`` for each verified overlap.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Word positions are 0-based within the
    document. Items without words never match, and phrase matches are included. Duplicate input rows
    are counted once.
    """
    return _compute_overlaps(documents, benchmark).select(
        "key.doc_id", "item.item_id", "first_word", "last_word", "matched_words"
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, matched_words, overlaps, phrases`` per document.

    ``matched_words`` is the maximum across overlaps, and ``overlaps`` lists each one as
    ``item_id:first_word:last_word``. Phrase matches are listed in ``phrases`` in the same format
    and do not affect other columns. Null or empty texts are never contaminated, and an empty
    benchmark flags no documents.
    """
    location = expr(
        "concat_ws(':', coalesce(string(item.item_id), ''), first_word, last_word)"
    )
    is_phrase = col("is_phrase")

    def format_locations(condition: Column) -> Column:
        locations = collect_list(
            when(condition, struct("first_word", location.alias("place")))
        )
        return array_join(sort_array(locations)["place"], ",")

    overlap_stats = (
        _compute_overlaps(documents, benchmark)
        .groupBy("key")
        .agg(
            size(collect_set(when(~is_phrase, col("item"))))
            .cast("long")
            .alias("n_items"),
            F.max(when(~is_phrase, col("matched_words"))).alias("matched_words"),
            format_locations(~is_phrase).alias("overlaps"),
            format_locations(is_phrase).alias("phrases"),
        )
    )
    return (
        join_dimension(documents.select(document_key()), overlap_stats, "key")
        .fillna({"n_items": 0, "matched_words": 0, "overlaps": "", "phrases": ""})
        .selectExpr(
            "key.doc_id", "n_items > 0 AS contaminated", *overlap_stats.columns[1:]
        )
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any non-phrase benchmark item, preserving all columns."""
    non_phrase_items = benchmark.filter(size(_words()) > MAX_PHRASE_WORDS)
    contaminated_keys = sized_for_join(
        _compute_overlaps(documents, non_phrase_items).select("key").distinct()
    )
    return (
        to_keyed_rows(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _words() -> Column:
    return regexp_extract_all(lower(whole_text()), lit(_WORD_PATTERN), 0)


def _compute_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items = store(
        benchmark.select(item_key.alias("item"), _words().alias("words")).distinct()
    )
    corpus = repartition_if_small(documents.select(document_key(), "text")).select(
        "key", _words().alias("words")
    )
    masks = list(SEED_MASKS)
    item_seeds = _extract_seeds(items, "item", SEED_MASKS)
    word_count = size("words")
    phrase_lengths = (
        items.filter(word_count.between(1, MAX_PHRASE_WORDS))
        .select(word_count)
        .distinct()
    )
    for (length,) in phrase_lengths.collect():
        masks.append("1" * length)
        item_seeds = item_seeds.union(
            _extract_seeds(items.filter(word_count == length), "item", masks[-1:])
        )
    regions = _find_candidate_regions(_extract_seeds(corpus, "key", masks), item_seeds)
    return _verify_regions(
        with_excerpts(regions, documents, _words()).join(items, "item")
    ).distinct()


def _extract_seeds(texts: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """Return ``key, position, seed`` for every mask at every position in ``words``."""
    hashed = texts.select(
        key, transform("words", lambda word: xxhash64(word)).alias("hashes")
    )
    exploded = hashed.select(
        key, "hashes", posexplode_outer("hashes").alias("position", "first")
    )

    def compute_seed(mask: str) -> Column:
        offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
        selected_hashes = [
            get("hashes", col("position") + offset) for offset in offsets
        ]
        return when(
            selected_hashes[-1].isNotNull(),
            xxhash64(lit(int(mask, 2)), *selected_hashes),
        )

    seeds = explode(array(*map(compute_seed, masks)))
    return exploded.select(key, "position", seeds.alias("seed")).filter(
        "seed IS NOT NULL"
    )


def _bloom_filter_seeds(corpus_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter the corpus seeds with a Bloom filter of the item seeds to reduce shuffle size.

    The filter is a table of at most 2^20 64-bit slots, regardless of the benchmark size.
    """
    slot = shiftrightunsigned("seed", 64 - _BLOOM_SLOT_BITS)
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = item_seeds.groupBy(slot.alias("slot")).agg(
        bit_or(bitmask).alias("present")
    )
    return (
        corpus_seeds.withColumn("slot", slot)
        .join(broadcast(bloom_filter), "slot")
        .filter(col("present").bitwiseAND(bitmask) == bitmask)
        .select(corpus_seeds.columns)
    )


def _find_candidate_regions(
    corpus_seeds: DataFrame, item_seeds: DataFrame
) -> DataFrame:
    """Return the word range within one window of the seed hits for each item-document alignment."""
    hits = _bloom_filter_seeds(corpus_seeds, item_seeds).join(
        item_seeds.withColumnRenamed("position", "item_position"), "seed"
    )
    start = greatest(F.min("position") - WINDOW_WORDS, "diagonal", lit(0))
    return (
        hits.withColumn("diagonal", col("position") - col("item_position"))
        .groupBy("key", "item", "diagonal")
        .agg(
            start.alias("start"),
            (F.max("position") + WINDOW_WORDS - start).alias("length"),
        )
    )


def _verify_regions(regions: DataFrame) -> DataFrame:
    """Keep the regions whose ``excerpt`` meets the match threshold against the item's ``words``."""
    item_words = F.slice("words", col("start") - col("diagonal") + 1, "length")
    match_flags = zip_with(
        "excerpt", item_words, lambda doc_word, item_word: doc_word == item_word
    )
    match_positions = array_compact(
        transform(match_flags, lambda is_match, i: when(is_match, i))
    )
    window_size = least(size("words"), lit(WINDOW_WORDS))
    min_percent = when(window_size < MIN_ITEM_WORDS, 100).otherwise(MIN_MATCH_PERCENT)
    min_matches = ceil(window_size * min_percent / 100).cast("int")
    is_phrase = (window_size <= MAX_PHRASE_WORDS).alias("is_phrase")

    def summarize_matches(positions: Column) -> Column:
        window_starts = F.filter(
            positions,
            lambda pos, i: get(positions, i + min_matches - 1) < pos + window_size,
        )
        summary = struct(
            (col("start") + array_min(positions)).cast("bigint").alias("first_word"),
            (col("start") + array_max(positions)).cast("bigint").alias("last_word"),
            size(positions).cast("bigint").alias("matched_words"),
        )
        return when(size(window_starts) > 0, array(summary))

    return regions.select(
        "key", "item", is_phrase, inline(bind_once(match_positions, summarize_matches))
    )
