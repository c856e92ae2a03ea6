import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bookwarden.llm.tables import read, stored, get_tokenizer_path
from bookwarden.sources.book import create_literal_df


def test_each_stage_handles_its_injected_documents(spark, sample_book):
    docs, labels = read(spark, sample_book, "documents"), read(
        spark, sample_book, "labels"
    )
    high_quality_df = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars > 1500 AND text NOT RLIKE '[0-9@]'"
    )
    # Reverse the word order of high-quality documents to get new texts in the same style. The email address is fake.
    base_texts = [
        " ".join(reversed(row.text.split()))
        for row in high_quality_df.orderBy("doc_id").take(3)
    ]
    injected_texts = {
        -1: base_texts[0],
        -2: "$$$ ".join(base_texts[0].split()),
        -3: None,
        9_001: f"{base_texts[0]} more",
        -4: f"{base_texts[1]} {read(spark, sample_book, 'benchmark').first().text}",
        -5: f"{base_texts[2]} ann@example.org",
    }
    injected_df = create_literal_df(
        spark,
        [*injected_texts.items(), (-1, base_texts[0])],
        "doc_id long, text string",
    )
    docs = docs.unionByName(injected_df, allowMissingColumns=True).withColumns(
        {"score": F.lit("a"), "leaks": F.lit("b")}
    )
    input_columns = docs.columns
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sample_book))
        assert docs.columns == input_columns
        retained_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs.filter(F.col("doc_id").isin(*injected_texts)).collect()
            )
        )
    assert retained_ids_by_stage == [
        [-5, -4, -1, -1, 9_001],
        [-5, -4, -1],
        [-5, -1],
        [-5, -1],
    ]
    redacted = docs.filter("doc_id = -5").first()
    assert (redacted.text, redacted.n_chars) == (
        f"{base_texts[2]} [EMAIL]",
        len(base_texts[2]) + 8,
    )

    sequences_df = corpus_pipeline.pack(spark, docs, sample_book)
    assert sequences_df.select("doc_id").distinct().count() == docs.count() > 650
    packed_bytes = b"".join(
        row.token_ids
        for row in sequences_df.filter("doc_id = -5").orderBy("start").collect()
    )
    expected_ids = (
        Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
        .encode(redacted.text, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(packed_bytes, "<u4").tolist() == [*expected_ids, 1]


def test_empty_corpus_produces_empty_output(spark, sample_book, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read(spark, sample_book, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
