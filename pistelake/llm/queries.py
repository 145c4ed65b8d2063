"""Report queries that run each operator with its production settings over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake.llm.decontamination import check_contamination
from pistelake.llm.documents import assign_fold
from pistelake.llm.language_model import score_texts
from pistelake.llm.line_dedup import dedup_lines
from pistelake.llm.personal_data import PII_FORMATS, find_personal_data
from pistelake.llm.quality import MAX_REPEATED_PERCENT, MIN_WORDS, check_quality
from pistelake.llm.sentence_pieces import encode_texts
from pistelake.llm.simhash import near_duplicate_groups
from pistelake.llm.substring_dedup import remove_repeated_passages
from pistelake.llm.toxicity import score_toxicity, train_toxicity_model
from pistelake.llm.warc import WebArchive
from pistelake.sources.inputs import read_table
from pistelake.sources.scratch import create_scratch_folder


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's trigram and unigram log10 probabilities, holding out one of seven folds from training."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), train_on=~assign_fold(7).eqNullSafe(2)
    )
    held_out = (~F.col("trained_on")).alias("held_out")
    base_score = F.col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of fixed-format spans, plus all spans including learnt ones."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: ~span.learnt)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_FORMATS),
        F.sha2(serialise_spans(base_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token ids and whether they decode back to the original text."""
    return encode_texts(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (
        (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    ).alias("base_failed")
    results = check_quality(
        read_table(spark, data_dir, "documents"), report=metric_cols
    )
    return results.select("doc_id", *metric_cols, base_failed, "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, fetch them through its index, and report record and payload metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, create_scratch_folder(spark, "archive"))
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the matching item and its position."""
    return check_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and report removed word counts and remaining-text digests."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and report dropped line counts and remaining-text digests."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
