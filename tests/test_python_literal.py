"""Tests comparing the Python literal column expressions with Python's own parser. All inputs are synthetic."""

import ast
import json
import warnings

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pistelake.functions.python_literal import (
    dict_to_json,
    json_to_literal,
    legacy_repair,
)
from tests.support import create_df

TEXTS = st.text(st.characters(codec="utf-8")) | st.lists(
    st.sampled_from(
        [
            "'",
            '"',
            "\\",
            "None",
            "True",
            "x41",
            "u0041",
            ",}",
            ":",
            "\xa0",
            "\n",
            "\U000e0001",
            "/",
            "null",
        ]
    )
).map("".join)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
    max_leaves=12,
)
DOCUMENTS = st.lists(
    st.dictionaries(TEXTS, VALUES, max_size=4), min_size=15, max_size=30
)
LARGE_EXAMPLE_SETTINGS = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(expression(F.col("text"))).collect()]


def parse_literals(spark, texts):
    return [
        converted and json.loads(converted.json)
        for converted in evaluate(spark, dict_to_json, texts)
    ]


@LARGE_EXAMPLE_SETTINGS
@given(DOCUMENTS)
def test_repr_output_round_trips(spark, documents):
    assert (
        parse_literals(spark, [*map(repr, documents), *map(ascii, documents)])
        == documents * 2
    )


@LARGE_EXAMPLE_SETTINGS
@given(DOCUMENTS)
def test_json_to_literal_preserves_values(spark, documents):
    literals = evaluate(
        spark,
        json_to_literal,
        [json.dumps(document).replace("/", "\\/") for document in documents],
    )
    assert list(map(ast.literal_eval, literals)) == documents


def test_parses_non_canonical_literals(spark):
    texts = [
        " {1: [1, 2,], -2 : {'a': None, },\n}\n",
        r"""{'a': '\a\b\f\v\0\101\d\/\x27\U00000022', "b": "\'\""}""",
        "{'a': [+1, 1., .5, -.5e3, 1_000, 1E2, -0.0], 'tab': '\t', 'joined': 'a\\\nb'}",
        "{'a': 1, 'a': {'b': 1, 'b': 2}}",
        "{'a': [None,None,True], 'b':False}",
    ]
    with warnings.catch_warnings(action="ignore"):
        expected = [json.loads(json.dumps(ast.literal_eval(text))) for text in texts]
    assert parse_literals(spark, texts) == expected


def test_truncated_literals_return_null(spark):
    text = repr({"1": {"name": 'O\'B "x"}\\', "list": [None, 1.5, {}]}, "}": {}})
    assert parse_literals(spark, [text[:length] for length in range(len(text))]) == [
        None
    ] * len(text)


def test_malformed_or_unsupported_literals_return_null(spark):
    texts = [
        *(
            "None",
            "[]",
            "[{}]",
            "'{}'",
            "7",
            "{} x",
            "{}}",
            "{},",
            "{},{}",
            "{}]",
            "{1, 2}",
            "{,}",
            "{'a': [,]}",
        ),
        *("{'a': true}", "{'a': null}", "{'a': nan}", "{'a': NaN}"),
        *("{'a': -Infinity}", "{'a': 01}", "{a: 1}", "{1a: 1}"),
        *("{'a': 5 ' }", "{'a': 'b\nc'}", r"{'a': '\xZZ'}", r"{'a': '\U00110000'}"),
        *("{'a': (1,)}", "{'a' 1}", "{'a': 1,,}"),
        None,
    ]
    assert dict(zip(texts, parse_literals(spark, texts))) == dict.fromkeys(texts)


@pytest.mark.parametrize("piece", ["a", "\\", "'\"", "\xa0"])
def test_long_literals_do_not_overflow_stack(spark, piece):
    document = {"long": piece * 200_000, "many": [piece, None, 1] * 30_000}
    assert parse_literals(spark, [repr(document), repr(document)[:150_000]]) == [
        document,
        None,
    ]


def test_legacy_repair_preserves_known_bugs(spark):
    text = "{'detailedResults':True, 'detailedResults':  True, 'detailedResults': False, 'x': True, 'n': 'Nonell'}"
    assert evaluate(spark, legacy_repair, [text]) == [
        "{'detailedResults': true, 'detailedResults':  True, 'detailedResults': false, 'x': True, 'n': 'nullll'}"
    ]
