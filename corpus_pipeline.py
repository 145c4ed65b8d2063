"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenise a corpus.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the document columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake.llm.decontamination import remove_contaminated
from pistelake.llm.line_dedup import remove_common_lines
from pistelake.llm.sentence_pieces import encode_texts
from pistelake.llm.simhash import remove_near_duplicates
from pistelake.llm.toxicity import train_toxicity_model, remove_toxic
from pistelake.llm.workers import short_lived_shuffles
from pistelake.session import build_session
from pistelake.sources.drifted import fingerprint
from pistelake.sources.files import AnyPath, Location
from pistelake.sources.inputs import read_parquet, read_table, table_path
from pistelake.sources.journals import write_once
from pistelake.sources.scratch import IterationState

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Nothing is dropped if no document in ``docs`` is labelled toxic. Classification uses only the text, treating null
    as empty. Retained rows are unchanged.
    """
    return remove_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least ten documents, keeping the first occurrence so that one copy remains.

    Documents left with no words are dropped; null and blank texts pass through. ``n_chars`` is recomputed if present.
    """
    deduped_df = remove_common_lines(docs, min_documents=10, keep_first=True)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. All other rows pass through unchanged."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, verified by decoding them. Null or empty text yields no tokens."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory."""
    corpus = IterationState(read_table(spark, sf_dir, "documents"))
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            corpus.advance(stage(spark, corpus.rows, sf_dir), documents=F.count("*"))
    return corpus.rows


def build(spark: SparkSession, sf_dir: str, folder: AnyPath) -> dict[str, DataFrame]:
    """Like ``run``, but persist each stage's output in ``folder`` and return the tables keyed by stage name.

    Writes are atomic, and an interrupted build resumes after the last completed stage. Raises ``ValueError`` if
    ``folder`` was initialised from different input files.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = Location(spark, folder)
    input_fingerprint = fingerprint(
        *(Location(spark, table_path(sf_dir, name)) for name in INPUT_TABLES)
    )
    if not (fingerprint_file := root / "_inputs").exists():
        fingerprint_file.replace_text(input_fingerprint)
    if fingerprint_file.read_text() != input_fingerprint:
        raise ValueError(f"{root} was built from other input files; name a new folder")

    tables = {}
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            if not (root / name).exists():
                write_once(stage(spark, docs, sf_dir), root, name)
            docs = tables[name] = read_parquet(spark, root / name)
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus from the command line and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help=f"the folder with the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    args = parser.parse_args(argv)
    for name, table in build(build_session(), args.tables, args.output).items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
