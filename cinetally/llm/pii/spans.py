"""PII span detection and redaction using regex candidates, weak labelers and a classifier.

Base spans always count as PII. For each base type, they are the leftmost non-overlapping matches
that pass validation: email addresses, IPv4 addresses, card numbers of 16 to 19 digits with a valid
Luhn checksum, and international phone numbers of 8 to 15 digits. A classifier trained on the input
corpus adds further spans. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    desc,
    encode,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from cinetally.llm.common.documents import (
    document_key,
    to_keyed_rows,
    bind_once,
    whole_text,
)
from cinetally.llm.pii import labelers, learning
from cinetally.llm.pii.kinds import BASE_PII_KINDS, DETECTORS, PII_KINDS, Detector
from cinetally.operators.partitioning import (
    join_dimension,
    sized_for_join,
    repartition_if_small,
)
from cinetally.storage.scratch import store

MIN_PROBABILITY = 0.7

_CONTEXT_CHARS = 48
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_spans(documents: DataFrame) -> tuple[DataFrame, learning.SpanModel]:
    """Return ``doc_id, kind, start, end, base, probability`` per span, and the fitted model.

    Spans of different types may overlap, but a span added by the classifier is never contained in
    another span. Duplicate rows in ``documents`` are counted once.
    """
    spans, model = _detect_spans(documents)
    return (
        spans.select("key.doc_id", "kind", "start", "end", "base", "probability"),
        model,
    )


def pii_report(documents: DataFrame) -> DataFrame:
    """Summarize the PII in each row of ``documents``. Null or empty texts have no spans.

    The columns are ``doc_id``; the base span counts ``n_email, n_ip, n_card, n_phone``;
    ``base_sha256``, the hash of the list of base spans; and ``spans``, the list of all spans. Both
    lists are comma-separated ``kind:start:end`` entries, ordered by type and then by start offset.
    """
    is_base, kind = col("base"), col("kind")
    span_str = concat_ws(":", "kind", "start", "end").alias("place")
    entry = struct(array_position(lit(list(PII_KINDS)), kind), "start", span_str)

    def format_span_list(entries: Column) -> Column:
        return array_join(sort_array(collect_list(entries))["place"], ",")

    counts = {
        f"n_{name}": count_if(is_base & (kind == name)) for name in BASE_PII_KINDS
    }
    spans, _ = _detect_spans(documents)
    span_summary = spans.groupBy("key").agg(
        *(count.alias(name) for name, count in counts.items()),
        format_span_list(when(is_base, entry)).alias("base_spans"),
        format_span_list(entry).alias("spans"),
    )
    return (
        join_dimension(documents.select(document_key()), span_summary, "key")
        .fillna(0)
        .fillna("")
        .select(
            "key.doc_id", *counts, sha2("base_spans", 256).alias("base_sha256"), "spans"
        )
    )


def redact(documents: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. For redacted texts,
    ``length_column`` is set to the new length. All other values, including nulls, are unchanged.
    """
    spans, _ = _detect_spans(documents)
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "covered", "kind"))).alias("marks"),
        F.max("end").alias("last_end"),
    )
    # UTF-32 allows constant-time seeks; with UTF-8, every substring would scan from the start.
    masked = bind_once(encode(whole_text("row.text"), "UTF-32"), _mask_spans)
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if length_column:
        length = F.length("masked").cast(documents.schema[length_column].dataType)
        row = row.withField(length_column, coalesce(length, col("row")[length_column]))
    return (
        to_keyed_rows(documents)
        .join(sized_for_join(spans_by_doc), "key", "left")
        .withColumn("masked", when(col("marks").isNotNull(), masked))
        .select(row.alias("row"))
        .select("row.*")
    )


def _mask_spans(encoded: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        data = substring(encoded, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(_UTF32_BOM), data), "UTF-32")

    def mask_span(span: Column) -> Column:
        return concat(
            slice_text(span.covered, span.start), lit("<"), upper(span.kind), lit(">")
        )

    segments = transform(
        F.filter("marks", lambda span: span.start >= span.covered), mask_span
    )
    suffix = slice_text(col("last_end"), shiftright(F.length(encoded), 2))
    return concat(array_join(segments, ""), suffix)


def _detect_spans(documents: DataFrame) -> tuple[DataFrame, learning.SpanModel]:
    """Return accepted spans and the model. ``covered`` is the maximum end of preceding spans."""
    votes = labelers.labeler_votes()
    extra_features = labelers.extra_features() | {
        f"is_{kind}": col("kind") == kind for kind in PII_KINDS
    }
    features = array(
        *(feature.cast("tinyint") for feature in (votes | extra_features).values())
    )
    base_detector_ids = [
        index for index, detector in enumerate(DETECTORS) if detector.base
    ]
    candidates = store(
        _extract_candidates(documents)
        .withColumn("passes", labelers.passes_validation())
        .withColumn("base", col("finder").isin(base_detector_ids) & col("passes"))
        .select("key", "kind", "start", "end", "base", features.alias("features"))
    )
    model = learning.fit(candidates, list(votes), list(extra_features))

    span_window = Window.partitionBy("key").orderBy(
        "start", desc("end"), desc("base"), "kind"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        candidates.withColumn("probability", model.probability(col("features")))
        .filter(col("base") | (col("probability") >= MIN_PROBABILITY))
        .withColumn("covered", coalesce(prev_max_end, lit(0)))
        .filter("base OR end > covered")
    )
    return spans, model


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """Return ``key, finder, kind, value, before, after, start, end`` for every detector match."""
    texts = repartition_if_small(
        documents.select(document_key(), whole_text().alias("text"))
    )
    matches = concat(
        *(_detector_matches(i, detector) for i, detector in enumerate(DETECTORS))
    )
    match_window = Window.partitionBy("key", "finder").orderBy("number")
    return (
        texts.select("key", inline(matches))
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + F.length("value")).over(match_window).cast("int")
        )
        .withColumn("start", col("end") - F.length("value"))
        .withColumn(
            "kind", lit([detector.kind for detector in DETECTORS])[col("finder")]
        )
    )


def _detector_matches(detector_id: int, detector: Detector) -> Column:
    """Return a detector's matches in ``text``, each with its context and preceding gap length."""

    def with_context(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return struct(
                lit(detector_id).alias("finder"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        return transform(values, build_match)

    def build_if_nonempty(values: Column) -> Column:
        gaps = split("text", detector.pattern)
        return when(
            size(values) > 0, bind_once(gaps, lambda parts: with_context(values, parts))
        )

    matches = bind_once(
        regexp_extract_all("text", lit(detector.pattern), 0), build_if_nonempty
    )
    return coalesce(when(col("text").rlike(detector.needs), matches), array())
