"""Weak supervision labelers. Each votes 1 (PII), -1 (not PII) or 0 (abstain) on a candidate.

A candidate row has a detector index (``finder``), a ``kind``, the matched ``value``, and the
context ``before`` and ``after`` it. No labeler is treated as ground truth: their accuracies are
estimated from how often they agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    get,
    length,
    lit,
    split,
    when,
)

from cinetally.llm.pii.kinds import DETECTORS, Detector

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christopher Claire
    Daniel David Elizabeth Emily Emma Francisco Hans Isabel Isabelle James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis
    Manuel Maria María Marie Mark Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González
    Hernández Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy López Martin Martínez
    Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz
    Smith Taylor Thompson Wagner Weber White Williams Wilson
""".split()

# Words indicating that a capitalized word pair names a location, organization or document.
INSTITUTION_WORDS = """
    Association Avenue Bank Church City College Company Corporation Foundation Hospital Hotel
    Institute Lake License Museum Park Public River Road School Software Street University
""".split()

# Known prefixes of access keys and payment card numbers.
KEY_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ ghs_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
CARD_PREFIXES = "2 3 4 5 6".split()

# Context keywords that precede technical identifiers rather than PII.
TECHNICAL_CUES = (
    "version|release|build|section|isbn|doi|order|serial|commit|sha|md5|checksum|hash"
)


def _vote(approves: Column | None = None, objects: Column | None = None) -> Column:
    always_false = lit(False)
    approves, objects = (
        always_false if cond is None else cond for cond in (approves, objects)
    )
    return when(approves, 1).when(objects, -1).otherwise(0)


def _select_by_detector(build_expr: Callable[[Detector], Column | None]) -> Column:
    cases = ((index, build_expr(detector)) for index, detector in enumerate(DETECTORS))
    return coalesce(*(when(col("finder") == i, x) for i, x in cases if x is not None))


def _is_preceded_by_cue(cues: str) -> Column:
    """Check whether one of ``cues`` precedes the candidate with at most two short words between."""
    gap_pattern = r"(?:\P{L}+\p{L}{1,6}){0,2}\P{L}*\z"
    return col("before").rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){gap_pattern}")


def passes_validation() -> Column:
    """Return whether the candidate passes its detector's validator, or null if there is none."""
    return _select_by_detector(
        lambda detector: detector.check and detector.check(col("value"))
    )


def labeler_votes() -> dict[str, Column]:
    """Return vote expressions by labeler name.

    Requires a ``passes`` column computed by :func:`passes_validation`.
    """
    value, kind = col("value"), col("kind")
    words = when(kind == "name", split(value, " "))
    is_given_name = get(words, 0).isin(GIVEN_NAMES)
    has_card_prefix = value.rlike(f"^(?:{'|'.join(CARD_PREFIXES)})")
    before, after = col("before"), col("after")
    is_partial_match = before.rlike(r"(?:\w|[0-9][.-])\z") | after.rlike(
        r"^(?:\w|[.-][0-9])"
    )
    return {
        "regex_form": _vote(col("passes"), ~col("passes")),
        "regex_boundary": _vote(objects=is_partial_match),
        "regex_variety": _vote(objects=value.rlike(r"^(\w{1,30}?)(?:\W?\1)++\z")),
        "gazetteer_given_name": _vote(is_given_name, ~is_given_name),
        "gazetteer_surname": _vote(get(words, 1).isin(SURNAMES)),
        "gazetteer_institution": _vote(
            objects=arrays_overlap(words, lit(INSTITUTION_WORDS))
        ),
        "gazetteer_prefix": _vote(
            _has_key_prefix(), (kind == "card") & ~has_card_prefix
        ),
        "context_cue": _vote(
            _select_by_detector(lambda detector: _is_preceded_by_cue(detector.cues)),
            _select_by_detector(lambda detector: lit(detector.ambiguous))
            & ~_has_key_prefix(),
        ),
        "context_technical": _vote(objects=_is_preceded_by_cue(TECHNICAL_CUES)),
    }


def _has_key_prefix() -> Column:
    return (col("kind") == "secret") & col("value").rlike(
        f"^(?:{'|'.join(KEY_PREFIXES)})"
    )


def extra_features() -> dict[str, Column]:
    """Return the boolean features that the final classifier uses in addition to the votes."""
    return {
        "quoted": col("before").rlike(r"[\"']\z"),
        "assigned": col("before").rlike(r"[:=]\W{0,3}\z"),
        "opens_sentence": col("before").rlike(r"(?:\A|\n|[.!?] )\z"),
        "grouped": col("value").rlike(r"\W"),
        "long": length("value") >= 16,
    }
