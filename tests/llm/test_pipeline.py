"""Tests for each stage of the corpus pipeline, from documents to token IDs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import PipelineConfig
from foldwise.llm.language import fit_languages
from foldwise.llm.secret_scan import MASK
from foldwise.llm.tables import read_documents
from tests.helpers import read_job_output, collect_sorted_tuples
from tests.llm.helpers import (
    FOREIGN_TEXTS,
    documents,
    read_table_rows,
    with_clashing_columns,
)

# Fake token for testing; not a real credential.
TOKEN = "3f9a1c7e5b2d8046af13c9e7d5b80264a1f3c5e7"


def test_each_stage_consumes_previous_stage_output(
    spark, tiny_dir, tmp_path, tokenizer
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    long_text = " ".join(
        row["text"]
        for row in read_table_rows(tiny_dir, "documents")
        if row["lang"] == "en"
    )
    text_with_secret = (
        f'{long_text[5000:5600]} token = "{TOKEN}" {long_text[9000:9300]}'
    )
    injected_texts = {
        1000: None,
        1001: "",
        1002: "12 34",
        1003: "汉字 " * 50,
        1004: long_text,
        1005: long_text + " the",
        1006: text_with_secret,
    }
    injected_texts |= dict(enumerate(FOREIGN_TEXTS, 1007))
    injected_docs = documents(
        spark,
        list(injected_texts.values()),
        list(injected_texts),
        [None] * len(injected_texts),
        [None] * len(injected_texts),
    )
    read_documents(spark, tiny_dir).union(injected_docs).union(
        injected_docs
    ).write.parquet(str(tmp_path / "documents.parquet"))

    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).collect()
    stage_outputs = [
        read_job_output(spark, tmp_path, "corpus_pipeline", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == injected_docs.dtypes for df in stage_outputs)
    filtered, deduplicated, masked, mixed = (
        collect_sorted_tuples(df, "doc_id", "text", "n_chars") for df in stage_outputs
    )

    assert {doc_id for doc_id, text in texts.items() if len(text) > 40} <= {
        row[0] for row in filtered
    }
    assert [row[0] for row in filtered if row[0] >= 1000] == [
        1004,
        1004,
        1005,
        1005,
        1006,
        1006,
    ]
    assert [row[0] for row in deduplicated if row[0] >= 1000] == [1004, 1006]
    assert len({row[1] for row in deduplicated}) == len(deduplicated) > 0.9 * len(texts)
    assert [row[0] for row in masked] == [row[0] for row in deduplicated]
    assert masked[-1] == (
        1006,
        text_with_secret.replace(TOKEN, MASK),
        len(text_with_secret) - len(TOKEN) + len(MASK),
    )
    assert set(mixed) < set(masked)
    assert len(mixed) > len(set(mixed))
    assert sorted(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokenized_rows
    ) == [row[:2] for row in mixed]
    assert all(row.is_lossless for row in tokenized_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_duplicates_and_empty_input(
    spark, tiny_dir, name, stage
):
    columns_with_nulls = {
        column: F.when(F.col("doc_id") % 7 != n, F.col(column))
        for n, column in enumerate(corpus_pipeline.COLUMNS)
    }
    docs = with_clashing_columns(
        read_documents(spark, tiny_dir).withColumns(columns_with_nulls)
    )
    result = stage(spark, docs.union(docs), tiny_dir)
    assert result.toArrow().num_rows > 0
    assert name == "bpe_encoding" or result.columns == corpus_pipeline.COLUMNS
    assert stage(spark, docs.limit(0), tiny_dir).collect() == []


def test_stage_outputs_for_edge_case_rows(spark, tiny_dir, tokenizer):
    english_texts = [
        row["text"]
        for row in read_table_rows(tiny_dir, "documents")
        if row["lang"] == "en"
    ]
    short_text = " ".join(english_texts)[:500]
    secret_suffix = f' token = "{TOKEN}"'
    long_text = " ".join(english_texts * 3)
    rows = [
        (None, short_text),
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (4, long_text + secret_suffix),
    ]
    docs = documents(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        [None, *["en"] * 5],
        [None] * 6,
    )

    def run_stage(stage, *columns):
        return collect_sorted_tuples(
            stage(spark, with_clashing_columns(docs), tiny_dir),
            "doc_id",
            *(columns or ["text"]),
        )

    assert run_stage(corpus_pipeline.filter_languages) == [rows[0], *rows[3:]]
    assert run_stage(corpus_pipeline.deduplicate) == [rows[1], rows[3], rows[5]]
    assert run_stage(corpus_pipeline.mask_secrets) == [
        *rows[:5],
        (4, long_text + secret_suffix.replace(TOKEN, MASK)),
    ]
    expected_tokens = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, True)
        for doc_id, text in rows
    ]
    assert (
        run_stage(corpus_pipeline.tokenize, "token_ids", "is_lossless")
        == expected_tokens
    )
    mixed_counts = Counter(
        collect_sorted_tuples(
            corpus_pipeline.mix(spark, docs, tiny_dir, PipelineConfig(epochs=20)),
            "doc_id",
            "text",
        )
    )
    assert mixed_counts.keys() == set(rows) and 80 < mixed_counts.total() < 160


def test_language_stage_supports_many_labels(spark, small_dir):
    docs = read_documents(spark, small_dir).withColumn(
        "lang", F.concat("lang", F.col("doc_id") % 48)
    )
    assert docs.select("lang").distinct().count() >= 176
    assert (
        corpus_pipeline.filter_languages(spark, docs, small_dir).count()
        >= 0.95 * docs.count()
    )


def test_unlabelled_corpus_requires_saved_language_model(
    spark, tiny_dir, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    labelled_docs = read_documents(spark, tiny_dir)
    data_dir = str(tmp_path)
    docs = labelled_docs.union(documents(spark, [*FOREIGN_TEXTS, "12"], range(-5, 0)))
    docs = docs.withColumn("lang", F.expr("string(NULL)"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(ValueError, match="language_model"):
        corpus_pipeline.run(spark, data_dir)
    assert corpus_pipeline.filter_languages(spark, docs, data_dir).filter(
        "doc_id < 0"
    ).count() == len(FOREIGN_TEXTS)
    assert "no language" in caplog.text

    fit_languages(labelled_docs).write.parquet(f"{data_dir}/model")
    retained_ids = collect_sorted_tuples(
        corpus_pipeline.run(
            spark, data_dir, settings=PipelineConfig(language_model=f"{data_dir}/model")
        ),
        "doc_id",
    )
    assert (
        min(retained_ids) >= (0,) and len(retained_ids) >= 0.98 * labelled_docs.count()
    )


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    executed_stages = []
    failing_stages = {"source_mixing"}
    data_dir = str(tmp_path)

    def make_stub_stage(name):
        def stage(spark, docs, sf_dir, settings):
            if name in failing_stages:
                raise KeyboardInterrupt
            executed_stages.append(name)
            return docs.withColumn("text", F.concat("text", F.lit("+")))

        return name, stage

    def run_and_record_stages(settings=PipelineConfig()):
        executed_stages.clear()
        assert {
            row.text
            for row in corpus_pipeline.run(
                spark, data_dir, data_dir, settings
            ).collect()
        } == {"a+++++"}
        return list(executed_stages)

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_names))
    )
    documents(spark, ["a"]).write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(KeyboardInterrupt):
        run_and_record_stages()
    failing_stages.clear()
    assert run_and_record_stages() == stage_names[3:]
    assert run_and_record_stages() == []
    assert (
        run_and_record_stages(PipelineConfig(min_secret_score=0.9))
        == run_and_record_stages()
        == stage_names[2:]
    )
    documents(spark, ["a", "a"], [0, 0]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    assert run_and_record_stages() == stage_names
