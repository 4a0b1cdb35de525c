"""Language identification by held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from meterwise.llm.jobs import document_languages, read_documents
from meterwise.llm.language import in_known_language, learn_profiles, predict_language
from tests.llm.documents import SCHEMA, frame, rows


def test_held_out_documents_get_their_language(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, found = read_documents(spark, folder), document_languages(spark, folder)
    assert found.count() == docs.count()
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts_are_undetermined(spark):
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "hello there"), (4, "hello there"), (None, "où est")]
    docs = spark.createDataFrame([(i, t, *[None] * 9) for i, t in odd], SCHEMA)
    profiles = learn_profiles(frame(spark, rows()))
    assert set(profiles) == {"en", "fr"}
    got = predict_language(docs, profiles).collect()
    assert sorted(r.doc_id for r in got if r.lang_pred == "und" and r.score == 0) == [1, 2, 3]
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    kept = in_known_language(docs, profiles, 0.0)
    assert kept.schema == docs.schema and kept.count() == 3
    assert learn_profiles(docs) == {}
    assert {r.lang_pred for r in predict_language(docs, {}).collect()} == {"und"}


def test_rare_languages_are_learnt_from_large_tables(spark):
    common = [(i, f"the {chr(97 + i % 26) * (i % 5 + 1)} old mills", "en") for i in range(3000)]
    rare = [(5000 + i, f"où est la forêt {i}", "fr") for i in range(5)]
    docs = spark.createDataFrame([(i, t, lang, *[None] * 8) for i, t, lang in common + rare], SCHEMA)
    few, every = learn_profiles(docs, sample=20), learn_profiles(docs)
    assert set(few) == {"en", "fr"}
    assert few["fr"] == pytest.approx(every["fr"], abs=1e-6) and few["en"] != pytest.approx(every["en"], abs=1e-6)
