import random

import pytest

import corpus_pipeline
from pistelake.llm.sentence_pieces import decode_tokens
from pistelake.schemas import ID, INT, TEXT, record
from pistelake.sources.scratch import ScratchSpace
from tests.llm.support import generate_text
from tests.support import Stop, assert_same_rows, simulate_executor_loss, write_rows


@pytest.mark.usefixtures("like_a_cluster")
def test_pipeline_applies_all_stages_despite_repeated_executor_loss(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 30)
    original_text = generate_text(rng, 3_000)
    clean_texts = {n: generate_text(rng, 80) for n in range(200)} | {200: original_text}
    # The insults are made up.
    toxic_texts = {
        n: f"{generate_text(rng, 80)} grobnik snarfle vexmoth" for n in range(300, 330)
    }
    texts = (
        clean_texts
        | toxic_texts
        | {n: f"{clean_texts[n]}\nAll rights reserved" for n in range(20)}
    )
    texts |= {
        400: f"{original_text} more",
        401: f"{generate_text(rng, 50)} {benchmark_item}",
    } | dict.fromkeys(range(500, 515), clean_texts[50])
    labels = [(n, int(n in toxic_texts)) for n in texts if n % 2]
    write_rows(
        tmp_path / "documents.parquet", texts.items(), record(doc_id=ID, text=TEXT)
    )
    write_rows(tmp_path / "labels.parquet", labels, record(doc_id=ID, toxic=INT))
    write_rows(
        tmp_path / "benchmark.parquet",
        [(1, benchmark_item)],
        record(item_id=ID, text=TEXT),
    )

    def write_with_executor_loss(scratch, df, original_write=ScratchSpace.write):
        written_df = original_write(scratch, df)
        simulate_executor_loss(spark)
        return written_df

    monkeypatch.setattr(ScratchSpace, "write", write_with_executor_loss)
    assert_same_rows(
        decode_tokens(corpus_pipeline.run(spark, str(tmp_path))),
        (clean_texts | {0: texts[0]}).items(),
    )


def test_interrupted_build_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def raise_stop(*_):
        raise Stop

    def run_build(**stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
        return corpus_pipeline.build(spark, str(tmp_path), tmp_path / "corpus")

    schema = record(doc_id=ID, text=TEXT)
    write_rows(tmp_path / "documents.parquet", enumerate("abc"), schema)
    with pytest.raises(Stop):
        run_build(
            first=lambda _, docs, __: docs.filter("doc_id > 0"), second=raise_stop
        )
    tables = run_build(
        first=raise_stop, second=lambda _, docs, __: docs.filter("doc_id < 2")
    )
    assert_same_rows(tables["first"], [(1, "b"), (2, "c")])
    assert_same_rows(tables["second"], [(1, "b")])

    write_rows(tmp_path / "documents.parquet", enumerate("abcd"), schema)
    with pytest.raises(ValueError, match="other input files"):
        run_build(first=raise_stop, second=raise_stop)
