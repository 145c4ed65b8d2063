"""Use record linkage to suggest a registration number (UID) for entrants recorded without one.

Each entrant has several blocking keys: the name alone, and the name combined with club, region, event type or
season. Each key splits its vote among the UIDs it has occurred with, including spellings within one edit.
A classifier scores the candidates from these votes.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import club_key, is_known_uid
from pistelake.operators.groups import first_per_group
from pistelake.operators.joins import lookup_join
from pistelake.operators.similarity import one_edit_pairs
from pistelake.plans.facts.flatten import placings
from pistelake.plans.models import training
from pistelake.session import run_concurrently
from pistelake.sources.files import AnyPath
from pistelake.sources.inputs import SilverTables
from pistelake.sources.scratch import materialize

_BLOCKING_KEYS = {
    "name": (),
    "club": ("club",),
    "region": ("region",),
    "event_type": ("short_desc",),
    "season": ("season",),
    "club_season": ("club", "season"),
}
FEATURES = (
    *(f"{key}_vote" for key in _BLOCKING_KEYS),
    "log_support",
    "log_days_outside_career",
)

_ENTRANT_KEY = ["event_key", "name"]
_MISSPELLING_WEIGHT = 0.25
# UIDs are masked for validation in one out of this many competitions.
_VALIDATION_ONE_IN = 10


def link_entrants(
    silver: SilverTables, folder: AnyPath, train_one_in: int = 6, min_vote: float = 0.0
) -> training.PredictionResult:
    """Suggest a UID for every named entrant whose UID is missing or masked for validation.

    Masked UIDs are passed through to the result as ``hidden_uid`` and are never used for training.

    Votes are computed from all entrants with an unmasked UID. The classifier has only nine coefficients and is
    trained on one in ``train_one_in`` competitions, using votes computed from the other competitions.

    By default, every UID observed with a name is scored, since career dates alone may identify the match. A
    placeholder name shared by thousands therefore yields a cross product of their entries and UIDs. Set ``min_vote``
    to prune candidates at the cost of recall: each must then rank first or reach that vote share on some blocking key.
    """
    spark = silver.results.sparkSession
    entrants = materialize(_prepare_entrants(silver))
    identified = entrants.filter(F.col("uid").isNotNull())
    unidentified = entrants.filter(F.col("uid").isNull())
    spellings = materialize(_spellings(entrants))

    is_train = F.pmod(F.xxhash64("comp_id"), F.lit(train_one_in)) == 0
    true_matches = (
        identified.filter(is_train)
        .select(*_ENTRANT_KEY, "uid")
        .distinct()
        .withColumn("label", F.lit(True))
    )
    train_votes = compute_candidate_votes(
        identified.filter(is_train), identified.filter(~is_train), spellings, min_vote
    )
    train_df = train_votes.join(true_matches, [*_ENTRANT_KEY, "uid"], "left").fillna(
        False, ["label"]
    )
    model, votes = run_concurrently(
        spark,
        lambda: training.fit_classifier(materialize(train_df), FEATURES, folder),
        lambda: materialize(
            compute_candidate_votes(unidentified, identified, spellings, min_vote)
        ),
    )

    best = first_per_group(
        training.with_probability(model, votes),
        _ENTRANT_KEY,
        [F.desc("probability"), "uid"],
    )
    best = best.select(
        *_ENTRANT_KEY,
        F.col("uid").alias("suggested_uid"),
        F.col("probability").alias("confidence"),
    )
    suggestions = materialize(
        lookup_join(
            unidentified.select(*_ENTRANT_KEY, "hidden_uid").distinct(),
            best,
            _ENTRANT_KEY,
            "left",
        )
    )
    matchable = lookup_join(
        suggestions,
        identified.select("uid").distinct(),
        {"hidden_uid": "uid"},
        "left_semi",
    )
    is_correct = F.col("suggested_uid").eqNullSafe(F.col("hidden_uid"))
    metrics = matchable.agg(
        F.count("*").alias("rows"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    return training.report(suggestions, metrics.first().asDict(), folder)


def _prepare_entrants(silver: SilverTables) -> DataFrame:
    results = silver.results.join(
        silver.competitions.select("comp_id", "start_date"), "comp_id", "left"
    )
    results = results.join(
        silver.events.select("event_key", "short_desc"), "event_key", "left"
    )
    event_cols = ["event_key", "comp_id", "start_date", "short_desc"]
    entrants = placings(results, ["name", "uid", "club", "region"], keep=event_cols)
    uid = F.when(is_known_uid(F.col("uid")), F.col("uid"))
    is_masked = F.col("comp_id") % _VALIDATION_ONE_IN == 0
    return entrants.filter(F.col("name") != "").withColumns(
        {
            "uid": F.when(~is_masked, uid),
            "hidden_uid": F.when(is_masked, uid),
            "letters": _normalize_name(F.col("name")),
            "club": club_key(F.col("club")),
            "season": F.year("start_date"),
        }
    )


def _normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, whitespace, punctuation and quoted nicknames."""
    accent_map = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xE0, 0x180))
    }
    unaccented = F.translate(
        F.lower(name), "".join(accent_map), "".join(accent_map.values())
    )
    return F.regexp_replace(unaccented, r'(?<=\s)"[^"]*"|[^\p{L}\p{N}]', "")


def _spellings(entrants: DataFrame) -> DataFrame:
    """Map each normalized name (``letters``) to its exact and one-edit matches (``written_as``), with a ``weight``."""
    names = entrants.select("letters").distinct()
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias(
        "letters", "written_as"
    )
    fuzzy_matches = one_edit_pairs(names).select(
        symmetric_pairs, F.lit(_MISSPELLING_WEIGHT).alias("weight")
    )
    return fuzzy_matches.union(names.select("letters", "letters", F.lit(1.0)))


def _explode_blocking_keys(name_col: str) -> Column:
    """Generate one row per blocking key, with its name in ``clue`` and the hash of its values in ``seen``."""
    key_structs = (
        F.struct(
            F.lit(key).alias("clue"),
            F.xxhash64(name_col, F.lit(key), *fields).alias("seen"),
        )
        for key, fields in _BLOCKING_KEYS.items()
    )
    return F.inline(F.array(*key_structs))


def compute_candidate_votes(
    entrants: DataFrame, history: DataFrame, spellings: DataFrame, min_vote: float
) -> DataFrame:
    """Return one row of ``FEATURES`` per entrant and candidate ``uid`` matched on at least one blocking key."""
    support = (
        lookup_join(history, spellings, ["letters"])
        .select("uid", "weight", _explode_blocking_keys("written_as"))
        .groupBy("seen", "uid")
        .agg(F.sum("weight").alias("support"))
    )
    totals = support.groupBy("seen").agg(
        F.max(F.struct("support", "uid")).alias("best"), F.sum("support").alias("all")
    )
    share = F.col("support") / F.col("all")
    candidates = lookup_join(support, totals, ["seen"]).filter(
        (share >= min_vote) | (F.col("uid") == F.col("best.uid"))
    )
    candidate_pairs = lookup_join(
        entrants.select(*_ENTRANT_KEY, "start_date", _explode_blocking_keys("letters")),
        materialize(candidates),
        ["seen"],
    )
    votes = candidate_pairs.groupBy(*_ENTRANT_KEY, "uid").agg(
        *(
            F.max(F.when(F.col("clue") == key, share).otherwise(0)).alias(f"{key}_vote")
            for key in _BLOCKING_KEYS
        ),
        F.log(F.max("support")).alias("log_support"),
        F.min("start_date").alias("day"),
    )
    career_spans = history.groupBy("uid").agg(
        F.min("start_date").alias("first"), F.max("start_date").alias("last")
    )
    gap_days = F.greatest(
        F.datediff("first", "day"), F.datediff("day", "last"), F.lit(0)
    )
    features_df = lookup_join(votes, career_spans, ["uid"]).withColumn(
        "log_days_outside_career", F.log1p(gap_days)
    )
    return features_df.select(*_ENTRANT_KEY, "uid", *FEATURES)
