"""Test every operator and pipeline stage on nulls, duplicates, very long text, column name conflicts and empty input."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from pistelake.llm.decontamination import check_contamination
from pistelake.llm.language_model import score_texts
from pistelake.llm.line_dedup import dedup_lines
from pistelake.llm.personal_data import find_personal_data
from pistelake.llm.quality import check_quality
from pistelake.llm.sentence_pieces import encode_texts
from pistelake.llm.simhash import near_duplicate_groups
from pistelake.llm.substring_dedup import remove_repeated_passages
from pistelake.llm.toxicity import score_toxicity, train_toxicity_model
from pistelake.sources.inputs import read_table
from tests.llm.support import generate_text
from tests.support import assert_same_rows, frozen, write_rows

BENCHMARK_ITEM = generate_text(random.Random(1), 20)
# The content the operators must detect appears only at the end of the long text. The email address is synthetic.
LONG_TEXT = (
    f"{generate_text(random.Random(2), 150_000)} {BENCHMARK_ITEM} last@example.org"
)
ROWS = [
    (1, None),
    (2, ""),
    (3, BENCHMARK_ITEM),
    (3, BENCHMARK_ITEM),
    (4, "one id"),
    (4, "two texts"),
    (None, "no id"),
    (None, None),
]
ROWS += [(5, LONG_TEXT)]
CONFLICTING_COLUMNS = [
    "document",
    "row",
    "score",
    "fingerprint",
    "component",
    "dropped",
    "position",
    "spans",
    "block",
    "item_id",
]

# Each operator is paired with a predicate that validates its output row for LONG_TEXT.
OPERATORS = {
    "language_model": (
        lambda docs, _: score_texts(docs, F.col("doc_id") > 2),
        lambda row: row.n_known == 150_022,
    ),
    "personal_data": (
        lambda docs, _: find_personal_data(docs),
        lambda row: row.spans[0].end == len(LONG_TEXT),
    ),
    "sentence_pieces": (lambda docs, _: encode_texts(docs), lambda row: row.round_trip),
    "quality": (
        lambda docs, _: check_quality(docs, report=["n_words"]),
        lambda row: row.n_words == 150_021,
    ),
    "decontamination": (
        lambda docs, load_table: check_contamination(docs, load_table("benchmark")),
        lambda row: row.end == 150_020,
    ),
    "toxicity": (
        lambda docs, load_table: score_toxicity(
            docs, train_toxicity_model(docs, load_table("labels"))
        ),
        lambda row: 0 < row.score < 0.5,
    ),
    "simhash": (
        lambda docs, _: near_duplicate_groups(docs),
        lambda row: row.component_id == 5,
    ),
    "substring_dedup": (
        lambda docs, _: remove_repeated_passages(docs),
        lambda row: row.removed == [(150_000, 150_020)],
    ),
    "line_dedup": (
        lambda docs, _: dedup_lines(docs, 2),
        lambda row: row.text == LONG_TEXT,
    ),
}
EXPECTED_ROWS_BY_STAGE = {
    "toxicity": ROWS,
    "line_dedup": ROWS,
    "simhash_near_dedup": [ROWS[n] for n in (0, 2, 4, 5, 6, 8)],
    "benchmark_decontamination": [row for row in ROWS if row[0] not in (3, 5)],
    "sentencepiece": ROWS,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    document_schema = ", ".join(
        [
            "doc_id long, text string, n_chars long",
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    document_rows = [
        (
            doc_id,
            text,
            None if text is None else len(text),
            *CONFLICTING_COLUMNS[:-1],
            None,
        )
        for doc_id, text in ROWS
    ]
    tables = {
        "documents": (document_rows, document_schema),
        "nothing": ([], document_schema),
        "benchmark": (
            [(None, BENCHMARK_ITEM, 1), (1, None, 1), (1, None, 1)],
            "item_id long, text string, item int",
        ),
        "labels": (
            [(1, 1), (2, 0), (2, 0), (3, 0), (4, None), (None, 1), (5, 0)],
            "doc_id long, toxic int",
        ),
    }
    for name, (rows, schema) in tables.items():
        write_rows(input_dir / f"{name}.parquet", rows, StructType.fromDDL(schema))
    return str(input_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(spark, odd_dir, name):
    def load_table(table_name):
        return read_table(spark, odd_dir, table_name)

    operator, check_long_text_row = OPERATORS[name]
    rows = operator(load_table("documents"), load_table).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    assert len({frozen(row) for row in rows if row.doc_id == 3}) == 1
    assert len({frozen(row[1:]) for row in rows if row.doc_id in (1, 2)}) == 1
    assert check_long_text_row(next(row for row in rows if row.doc_id == 5))
    assert operator(load_table("nothing"), load_table).collect() == []


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Deliberately truncated in the middle of a multi-byte character.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61206220C3' AS STRING) AS text")
    assert (
        remove_repeated_passages(docs).first().text == "a b \N{REPLACEMENT CHARACTER}"
    )
    assert encode_texts(docs).first().round_trip


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_expected_rows_and_preserves_columns(spark, odd_dir, name, stage):
    docs = read_table(spark, odd_dir, "documents")
    rows_by_id_and_text = {row[:2]: row for row in docs.collect()}
    result_df = stage(spark, docs, odd_dir)
    expected = [rows_by_id_and_text[row] for row in EXPECTED_ROWS_BY_STAGE[name]]
    if stage is corpus_pipeline.tokenise:
        assert_same_rows(
            result_df.select("doc_id", "round_trip"),
            [(row.doc_id, True) for row in expected],
        )
    else:
        assert result_df.dtypes == docs.dtypes
        assert_same_rows(result_df, expected)
    assert stage(spark, read_table(spark, odd_dir, "nothing"), odd_dir).collect() == []
