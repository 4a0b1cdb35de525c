"""The corpus pipeline: each stage keeps the documents' columns and what it should, and whole runs end well on odd tables."""

import os
import random
from string import ascii_lowercase

import corpus_pipeline
from meterwise.llm.jobs import held_out, read_documents
from meterwise.llm.language import in_known_language, learn_profiles
from tests.llm.documents import SCHEMA, frame, rows

ITEM = "Seven wise crows sat on the old mill counting every passing cart and never once agreed on the number."


def test_stages_hand_on_documents(spark, scratch):
    filler = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    data = rows() + [(7001, f"{filler} {ITEM}", "en", "a"), (7002, f"{filler} {ITEM}", "en", "a"), (7003, "12345 6789", "en", "a")]
    frame(spark, data).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        now = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns and now <= ids and now, name
        ids = now
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert not {7002, 7003} & set(texts) and not any("crows" in t for t in texts.values())


def test_run_over_an_empty_table(spark, scratch):
    frame(spark, rows()).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_noise_of_any_length_goes_and_held_out_texts_stay(spark):
    docs = read_documents(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    profiles = learn_profiles(docs.where(~held_out()))
    texts = docs.where(held_out())
    assert in_known_language(texts, profiles, corpus_pipeline.MIN_LANGUAGE_SCORES).count() == texts.count()
    # Random letters made up for the test, in one piece and in words.
    rng = random.Random(1)
    noise = ["".join(rng.choices(letters, k=size)) for size in (100, 300, 1000, 3000, 10_000) for letters in (ascii_lowercase, ascii_lowercase + 5 * " ") for _ in range(20)]
    made_up = spark.createDataFrame([(i, t, *[None] * 9) for i, t in enumerate(noise)], SCHEMA)
    assert in_known_language(made_up, profiles, corpus_pipeline.MIN_LANGUAGE_SCORES).count() <= 0.02 * len(noise)
