"""Detect personally identifiable information (PII) using only built-in Spark functions.

Matches of known formats are treated as confirmed PII and seed a Snowball-style bootstrap (Agichtein and Gravano, 2000).
The words around known entities become context patterns. A pattern is trusted if most of its matches are already known,
and the remaining matches of trusted patterns are then added to the known entities.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pistelake.llm.documents import document_key, sanitised_text
from pistelake.operators.joins import lookup_join
from pistelake.session import configure_session
from pistelake.sources.scratch import ScratchSpace, materialize


class PiiFormat(NamedTuple):
    """A regex, a cheaper prefilter regex that every matching text must also match, and a validator for each match."""

    pattern: str
    sign: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    """Check for 12 to 19 digits and a valid Luhn checksum (double every second digit from the right, sum digits)."""

    def luhn_term(digit: Column, idx: Column) -> Column:
        return (
            F.when(idx % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.length(_extract_digits(value)).between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# Possessive quantifiers and lookbehinds keep matching linear-time and prevent stack overflows on long runs of letters
# or digits. They do not change what is matched.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
    ),
    "ip": PiiFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers with no known format: an email address with its @ spelt out, a token that mixes letters with
# digits, underscores or @, or groups of digits.
_CANDIDATE_FORMAT = PiiFormat(
    r"(?<![\w.@-])(?:[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)*+"
    r"|(?=[A-Za-z.-]*+[0-9_@])(?=[0-9_.@-]*+[A-Za-z])[\w@]++(?:[.-][\w@]++)*+)"
    r"|(?:\([0-9]{1,5}\) ?|\+)?[0-9](?:[ ().-]{0,2}[0-9])++",
    r"[0-9_@]|[\[(]at[\])]",
    lambda value: F.length(value) >= 6,
)
_UNKNOWN = "unknown"
# Fallback kind for likely PII that does not resemble any seed.
OTHER_KIND = "identifier"
_CONTEXT_CHARACTERS = 64
# Standard normal quantile for a one-sided 95% lower confidence bound.
_Z_SCORE = 1.645


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    generations: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and then by kind in ``PII_FORMATS`` order.

    Each span has a ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), a ``confidence`` and
    a ``learnt`` flag. Non-learnt spans are the leftmost matches of each format that pass validation, and learnt spans
    never overlap them. ``seeds`` can supply extra known identifiers (``kind``, ``value``) of any kind, such as customer
    numbers. Patterns must reach ``min_confidence``, which limits semantic drift from the seeds. Bootstrapping runs
    until convergence, or for at most ``generations`` iterations if set.

    A null or empty text has no spans. IDs may be null or duplicated, and each row gets an output row. Duplicates add no
    evidence because identifiers count once per pattern. Ties between kinds are broken alphabetically. Seeds containing
    a null are skipped, other columns are ignored, and empty input returns no rows.
    """
    with ScratchSpace(configure_session(docs.sparkSession)) as scratch:
        mentions = scratch.write(_find_mentions(docs))
        confirmed = mentions.filter(F.col("kind") != _UNKNOWN)
        known = confirmed.select("instance", "kind")
        if seeds is not None:
            known = known.union(
                seeds.select(_normalise_identifier(F.col("value")), "kind").dropna()
            )
        edges = mentions.select(F.explode("patterns").alias("pattern"), "instance")
        known = bootstrap(edges, known, min_confidence, generations, scratch)

        learnt = (
            mentions.filter(F.col("kind") == _UNKNOWN)
            .drop("kind")
            .join(known, "instance")
        )
        confirmed = confirmed.withColumns(
            {"confidence": F.lit(1.0), "learnt": F.lit(False)}
        )
        detections = confirmed.unionByName(learnt.withColumn("learnt", F.lit(True)))
        kind_order = F.array_position(F.lit(list(PII_FORMATS)), F.col("kind"))
        span = F.struct("kind", "start", "end", "confidence", "learnt").alias("span")
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("start", kind_order, span))
        )["span"]
        spans = materialize(
            detections.groupBy("document").agg(sorted_spans.alias("spans"))
        )
    docs_with_spans = docs.select(document_key()).join(spans, "document", "left")
    return docs_with_spans.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    generations: int | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Propagate labels from ``seeds`` (``instance``, ``kind``) over ``edges`` (``pattern``, ``instance``).

    A pattern's confidence is the Wilson lower bound on the fraction of its distinct instances that are known, each
    weighted by its own confidence. A new instance inherits the confidence of its best pattern. Because one context can
    match several kinds, the instance gets the most common kind among seeds with the same shape. If there are none, it
    falls back to the majority kind among the pattern's known instances, and then to ``OTHER_KIND``.
    Returns every known ``instance`` with its ``confidence`` and ``kind``.
    """
    edges = edges.distinct()
    pattern_sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    has_min_support = (
        _wilson_lower_bound(F.col("size"), F.col("size")) >= min_confidence
    )
    edges = scratch.write(
        lookup_join(edges, pattern_sizes.filter(has_min_support), ["pattern"])
    )
    known = scratch.write(
        seeds.groupBy("instance").agg(
            F.lit(1.0).alias("confidence"), F.min("kind").alias("kind")
        )
    )
    shape = F.regexp_replace(
        F.regexp_replace("instance", "[a-z]+", "a"), "[0-9]", "9"
    ).alias("shape")
    kind_by_shape = known.groupBy(shape).agg(
        F.mode("kind", deterministic=True).alias("kind_of_shape")
    )

    # The loop terminates because the set of instances is finite and every iteration but the last adds at least one.
    for _ in count() if generations is None else range(generations):
        trusted = _score_patterns(edges, known).filter(
            F.col("confidence") >= min_confidence
        )
        candidates = lookup_join(
            edges.join(known, "instance", "left_anti"), trusted, ["pattern"]
        ).groupBy("instance")
        best_matches = candidates.agg(
            F.min(F.struct(-F.col("confidence"), "confidence", "kind")).alias("best")
        )
        best_matches = lookup_join(
            best_matches.withColumn("shape", shape), kind_by_shape, ["shape"], "left"
        )
        kind = F.coalesce("kind_of_shape", "best.kind").alias("kind")
        new_instances = scratch.write(
            best_matches.select("instance", "best.confidence", kind)
        )
        if new_instances.isEmpty():
            break
        known = known.union(new_instances)
    return known


def _score_patterns(edges: DataFrame, known: DataFrame) -> DataFrame:
    votes = (
        edges.join(known, "instance")
        .groupBy("pattern", "size", "kind")
        .agg(F.sum("confidence").alias("votes"))
    )
    kind = F.when(
        2 * F.max("votes") > F.sum("votes"), F.max_by("kind", "votes")
    ).otherwise(OTHER_KIND)
    confidence = _wilson_lower_bound(F.sum("votes"), F.col("size"))
    return (
        votes.groupBy("pattern", "size")
        .agg(confidence.alias("confidence"), kind.alias("kind"))
        .drop("size")
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    # Round so that floating-point summation order cannot affect how patterns are ranked.
    return F.round((successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2), 9)


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return valid format matches and the candidates that do not overlap them, each with its context patterns."""
    matches = (
        _find_matches(docs, PII_FORMATS | {_UNKNOWN: _CANDIDATE_FORMAT})
        .distinct()
        .repartition("document")
    )
    running_window = Window.partitionBy("document", "kind").orderBy("number")
    spans = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    spans = spans.withColumn("start", F.col("end") - F.col("length")).filter(
        F.col("accepted").isNotNull()
    )

    is_confirmed = F.col("kind") != _UNKNOWN
    doc_window = Window.partitionBy("document")
    overlaps_prev = F.max(F.when(is_confirmed, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_confirmed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    spans = spans.withColumn(
        "overlaps", F.coalesce(overlaps_prev | overlaps_next, F.lit(False))
    )
    return spans.filter(is_confirmed | ~F.col("overlaps")).select(
        "document", "kind", "start", "end", "accepted.*"
    )


def _find_matches(docs: DataFrame, formats: dict[str, PiiFormat]) -> DataFrame:
    """Return each match with its index (``number``), ``length`` and preceding ``gap``, which determine its offsets."""

    def to_structs(kind: str) -> Column:
        def to_struct(value: Column, idx: Column) -> Column:
            before = F.col(f"{kind}_gaps")[idx]
            after = F.col(f"{kind}_gaps")[idx + 1]
            mention = F.struct(
                _normalise_identifier(value).alias("instance"),
                _context_patterns(before, after).alias("patterns"),
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                idx.alias("number"),
                F.length(before).alias("gap"),
                F.length(value).alias("length"),
                F.when(formats[kind].accepts(value), mention).alias("accepted"),
            )

        return F.when(F.col(f"{kind}_gaps").isNull(), F.array()).otherwise(
            F.transform(kind, to_struct)
        )

    text, values, gaps = F.col("text"), {}, {}
    for kind, (pattern, prefilter, validator) in formats.items():
        values[kind] = F.when(
            text.rlike(prefilter), F.regexp_extract_all(text, F.lit(pattern), 0)
        )
        gaps[f"{kind}_gaps"] = F.when(F.exists(kind, validator), F.split(text, pattern))
    df = docs.select(document_key(), sanitised_text()).filter(
        text.rlike(_CANDIDATE_FORMAT.sign)
    )
    return (
        df.withColumns(values)
        .withColumns(gaps)
        .select("document", F.inline(F.concat(*map(to_structs, formats))))
    )


def _normalise_identifier(value: Column) -> Column:
    """Lowercase an identifier and strip separators so that differently formatted mentions compare equal."""
    return F.lower(F.regexp_replace(value, "[ ()+-]", ""))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns, where available: one word before, two before, one each side, two after."""
    contexts = F.right(before, F.lit(_CONTEXT_CHARACTERS)), F.left(
        after, F.lit(_CONTEXT_CHARACTERS)
    )
    left, right = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}++"), 0)
        for context in contexts
    )

    def build_patterns(tokens: Column) -> Column:
        slot, space = F.lit(" _ "), F.lit(" ")
        templates = [
            (tokens[1], slot),
            (tokens[0], space, tokens[1], slot),
            (tokens[1], slot, tokens[2]),
        ]
        return F.array_compact(
            F.array(
                *(
                    F.concat(*t)
                    for t in [*templates, (slot, tokens[2], space, tokens[3])]
                )
            )
        )

    positions = (left, -2), (left, -1), (right, 1), (right, 2)
    tokens = F.array(
        *(F.try_element_at(words, F.lit(position)) for words, position in positions)
    )
    return F.transform(F.array(tokens), build_patterns)[0]
