"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from pistelake.llm.personal_data import find_personal_data
from pistelake.llm.queries import personal_data_spans
from pistelake.sources.scratch import ScratchSpace
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, create_df, read_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def learnt(spark, texts, **options):
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    return {
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in rows
        for s in row.spans
        if s.learnt
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_format_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"ab_@@...-+ (😀\n٣",
        "1",
        "25",
        "256",
        "007",
        "0000",
        "+1 234 567",
        "x@y.z",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999",
        "+000000000000",
        "1.1.1.1@a.b",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    rows = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    assert [
        [span[:3] for span in row.spans if not span.learnt] for row in rows
    ] == list(map(plain_spans, texts))


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@" + "b." * 200_000 + "c",
        "7" * 400_000 + ".1",
        "a@b.c " * 30_000,
    ]
    result_df = find_personal_data(documents(spark, enumerate(texts)))
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(spans)"), enumerate([0, 0, 1, 0, 30_000])
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_patterns_bootstrapped_from_seeds_detect_unseen_identifiers(spark):
    handles = [f"fencer_{n}" for n in range(30)]
    texts = [
        f"Please write to {identifier} soon"
        for identifier in [*(f"u{n}@example.org" for n in range(300)), *handles]
    ]
    texts += [f"My handle: {identifier}" for identifier in [*handles, "never_mailed"]]
    texts += [
        "😀 write to ann [at] example [dot] org",
        "Please write to somebody soon",
        "Model XK-20000 sold 1234567",
    ]
    first_generation = {
        ("email", identifier) for identifier in [*handles, "ann [at] example [dot] org"]
    }
    assert learnt(spark, texts, generations=1) == first_generation
    assert learnt(spark, texts) == first_generation | {("email", "never_mailed")}


def test_bootstrapping_iterates_until_convergence(spark):
    # The addresses and handles are synthetic. Each context is accepted once the previous group of handles is known.
    addresses = [f"u{n}@example.org" for n in range(70)]
    groups = [
        addresses[50:],
        *([f"fencer_{group_id}_{n}" for n in range(20)] for group_id in range(7)),
    ]
    texts = [
        f"{context} {identifier}"
        for n, context in enumerate("abcdefg")
        for identifier in addresses[:50] + groups[n] + groups[n + 1]
    ]
    assert learnt(spark, texts) == {
        ("email", identifier) for group in groups[1:] for identifier in group
    }


def test_value_shape_determines_kind_in_ambiguous_context(spark):
    texts = [
        f"contact {identifier}"
        for n in range(12)
        for identifier in (f"a{n}@example.org", f"+44 20 7946 00{10 + n}")
    ]
    detected = learnt(spark, [*texts, "contact (44) 20 7946 0999", "contact fencer_7"])
    assert detected == {("phone", "(44) 20 7946 0999"), ("identifier", "fencer_7")}


def test_learns_new_kind_from_custom_seeds_and_ignores_duplicates_and_weak_contexts(
    spark,
):
    customer_numbers = [f"KD-{n}0451" for n in range(10)]
    texts = (
        [f"customer number {number}" for number in customer_numbers]
        + ["call +44 20 7946 0000"] * 50
        + ["call 555-0199"]
    )
    texts += [f"the 10.0.0.{n}" for n in range(10)] + [
        f"the part-{n}000" for n in range(10)
    ]
    seed_rows = [
        *(("customer", number) for number in customer_numbers[1:]),
        (None, "555-0199"),
        ("x", None),
    ]
    seeds_df = create_df(spark, seed_rows, "kind string, value string")
    assert learnt(spark, texts, seeds=seeds_df) == {
        ("customer", number) for number in customer_numbers
    }


def test_sample_document_spans_match_reference_without_python_udfs(
    spark, data_dir, monkeypatch
):
    intermediate_dfs = []
    original_write = ScratchSpace.write
    monkeypatch.setattr(
        ScratchSpace,
        "write",
        lambda scratch, df: intermediate_dfs.append(df) or original_write(scratch, df),
    )
    report_df = personal_data_spans(spark, data_dir)
    plans = " ".join(
        df._jdf.queryExecution().analyzed().toString()
        for df in [*intermediate_dfs, report_df]
    )
    assert not re.search("Python|Arrow|Pandas|RDD", plans)

    expected = []
    for row in read_rows(data_dir, "documents"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in plain_spans(row["text"])
        )
        expected.append(
            (
                row["doc_id"],
                *map(serialized_spans.count, REFERENCE_FORMATS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows(report_df.drop("spans"), expected)
