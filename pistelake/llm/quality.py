"""Heuristic quality rules, applied as a cascade that short-circuits at the first rule that rejects a text."""

import operator
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pistelake.llm.documents import select_id_and_text
from pistelake.llm.measures import MeasuredTexts
from pistelake.llm.sampling import bounded_sample
from pistelake.llm.workers import map_batches
from pistelake.sources.scratch import ScratchSpace


class Rule(NamedTuple):
    """A named quality check. ``rejects`` looks up measures by name and returns a boolean mask of the failing texts."""

    name: str
    rejects: Callable[[MeasuredTexts], np.ndarray]


def ratio_rule(
    name: str, numerator: str, compare: Callable, percent: int, denominator: str
) -> Rule:
    """Build a rule that rejects a text if ``compare`` holds between ``100 * numerator`` and ``percent * denominator``.

    ``numerator`` and ``denominator`` are measure names.
    """
    return Rule(
        name,
        lambda texts: compare(100 * texts[numerator], percent * texts[denominator]),
    )


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Mostly the Gopher quality filters (Rae et al., 2021). None of them depends on a word list.
RULES = (
    Rule("too_short", lambda texts: texts["n_words"] < MIN_WORDS),
    ratio_rule(
        "repeated_phrases",
        "n_repeat_words",
        operator.gt,
        MAX_REPEATED_PERCENT,
        "n_words",
    ),
    ratio_rule(
        "repeated_lines", "n_dup_lines", operator.gt, MAX_REPEATED_PERCENT, "n_lines"
    ),
    ratio_rule("short_words", "word_chars", operator.lt, 300, "n_words"),
    ratio_rule("long_words", "word_chars", operator.gt, 1_000, "n_words"),
    ratio_rule("many_symbols", "n_symbols", operator.gt, 10, "n_words"),
    ratio_rule("few_letters", "n_lettered_words", operator.lt, 80, "n_words"),
    ratio_rule("upper_case", "n_upper_words", operator.gt, 50, "n_words"),
    ratio_rule("bullet_list", "n_bullet_lines", operator.gt, 90, "n_lines"),
    ratio_rule("cut_off_lines", "n_ellipsis_lines", operator.gt, 30, "n_lines"),
)


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Apply ``rules`` to every row, in the order chosen by ``order_rules`` from a sample of ``sample_size`` documents.

    Returns ``doc_id``, the measures listed in ``report``, ``kept`` and ``rejected_by`` (the first failing rule).
    Reported measures are computed for every text, the others only for texts that reach a rule that needs them. Rule
    order never affects ``kept``, but it determines ``rejected_by`` when a text fails several rules.

    A null or empty text has no words or lines, and the default rules reject it as too short. A measure exactly at its
    threshold passes. Rows are evaluated independently, so IDs may be null or duplicated. Other columns are ignored, and
    empty input returns no rows.
    """
    cascade = partial(
        _apply_rules, rules=order_rules(docs, rules, sample_size), report=report
    )
    schema_fields = [
        "doc_id long",
        *(f"{measure} long" for measure in report),
        "kept boolean",
        "rejected_by string",
    ]
    return map_batches(select_id_and_text(docs), cascade, ", ".join(schema_fields))


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_size: int) -> list[Rule]:
    """Profile each rule on a sample and rank the rules by rejections per second."""
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = bounded_sample(select_id_and_text(docs), sample_size, scratch)
        schema = "seconds array<double>, failed array<array<long>>"
        profiles = map_batches(
            sample, partial(_profile_rules, rules=rules), schema
        ).collect()
    durations = [
        sum(profile.seconds[idx] for profile in profiles) for idx in range(len(rules))
    ]
    failure_counts = Counter(
        frozenset(failed) for profile in profiles for failed in profile.failed
    )
    return [
        rules[idx] for idx in rank_by_rejections_per_cost(durations, failure_counts)
    ]


def rank_by_rejections_per_cost(
    costs: Sequence[float], failure_counts: Mapping[frozenset[int], int]
) -> list[int]:
    """Greedily order rule indices by rejections per unit cost, given the number of texts failing each set of rules.

    Rules overlap, so each step counts only the texts that pass all previously selected rules (Babu et al., 2004). Rules
    that reject no additional texts come last, cheapest first.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        rejections = {
            rule: sum(n for failed, n in failure_counts.items() if rule in failed)
            for rule in remaining
        }
        order.append(
            remaining.pop(
                np.argmax(
                    [rejections[rule] / (costs[rule] or 1e-9) for rule in remaining]
                )
            )
        )
        failure_counts = {
            failed: n for failed, n in failure_counts.items() if order[-1] not in failed
        }
    return order


def _profile_rules(batch: pa.RecordBatch, rules: Sequence[Rule]) -> dict:
    durations = []
    is_rejected = np.zeros((batch.num_rows, len(rules)), bool)
    for idx, rule in enumerate(rules):
        start_time = time.thread_time()
        is_rejected[:, idx] = rule.rejects(MeasuredTexts(batch["text"]))
        durations.append(time.thread_time() - start_time)
    failed_rules = pa.array(
        [list(map(np.flatnonzero, is_rejected))], pa.list_(pa.list_(pa.int64()))
    )
    return {
        "seconds": pa.array([durations], pa.list_(pa.float64())),
        "failed": failed_rules,
    }


def _apply_rules(
    batch: pa.RecordBatch, rules: Sequence[Rule], report: Sequence[str]
) -> dict:
    texts = MeasuredTexts(batch["text"])
    measures = {measure: texts[measure] for measure in report}
    keep_mask = np.ones(batch.num_rows, bool)
    rejected_by = np.full(batch.num_rows, None)
    for rule in rules:
        is_rejected = rule.rejects(texts)
        rejected_idx = np.flatnonzero(keep_mask)[is_rejected]
        keep_mask[rejected_idx], rejected_by[rejected_idx] = False, rule.name
        texts = texts.without(is_rejected)
    return {
        "doc_id": batch["doc_id"],
        **measures,
        "kept": keep_mask,
        "rejected_by": pa.array(rejected_by, pa.string()),
    }
