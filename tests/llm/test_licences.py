"""Licence scans: the same terms in other clothes, and texts that only look alike."""

import time

from meterwise.llm.licences import SPELLINGS, recognise_licences

TERMS = "Permission is granted to use this work, provided that the licence and every acknowledgement stay in place. NO WARRANTY of non-infringement."
KNOWN = [("Example", f"Copyright (c) 2001 First Holder\n\n{TERMS}"), ("Zebra", TERMS), ("Other", "Other terms."), ("Empty", None)]


def test_layout_spelling_and_holders_do_not_count(spark):
    texts = [
        (1, TERMS),
        (2, "  (C) 2020 Someone Else\nAll rights reserved.\n" + TERMS.upper().replace(",", " --")),
        (3, "© 1999 Ä. Holder\n" + TERMS.replace("licence", "license").replace("acknowledgement", "acknowledgment").replace("non-infringement", "noninfringement").replace(" ", "\n\t")),
        (4, TERMS + " And more."),
        (5, None),
        (6, ""),
        (6, "other TERMS"),
        (None, "other terms"),
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, licence string")
    got = recognise_licences(docs, spark.createDataFrame(KNOWN, "licence string, text string"))
    found = sorted(((r.doc_id, r.licence) for r in got.collect()), key=str)
    assert found == sorted([(1, "Example"), (2, "Example"), (3, "Example"), (4, None), (5, None), (6, None), (6, "Other"), (None, "Other")], key=str)
    assert recognise_licences(docs.limit(0), docs.limit(0)).count() == 0


def test_other_alphabets_count_as_words(spark):
    end = "\n(c) 2001 Holder\nlast words"
    docs = spark.createDataFrame([(1, "Кошка спит на окне." + end), (2, "Поезд уходит в полночь." + end), (3, "licence licence licence")], "doc_id long, text string")
    known = spark.createDataFrame([("Train", "Поезд уходит в полночь." + end), ("Thrice", "license license license")], "licence string, text string")
    assert {r.doc_id: r.licence for r in recognise_licences(docs, known).collect()} == {1: None, 2: "Train", 3: "Thrice"}


def test_time_grows_with_the_text_alone(spark):
    million = 1_000_000
    texts = ["words of text " * (million // 14), "\n" * million, "-" * million, "- \n" * (million // 3), "Кошка" * (million // 5), "(c" * (million // 2), "copyright " * (million // 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    start = time.monotonic()
    assert recognise_licences(docs, docs.limit(0).withColumnRenamed("doc_id", "licence")).where("licence is null").count() == len(texts)
    assert time.monotonic() - start < 60


def test_usual_spellings_are_one(spark):
    pairs = [("sublicence", "sublicense"), ("sub-licence", "sublicense"), ("authorisation", "authorization"), ("judgement", "judgment"), ("wilful", "willful"), ("Non-Commercial", "NonCommercial")]
    pairs += SPELLINGS.items()
    texts = spark.createDataFrame([(i, f"No {other} here.") for i, (other, _) in enumerate(pairs)], "doc_id long, text string")
    known = spark.createDataFrame([(usual.lower(), f"No {usual} here.") for _, usual in pairs], "licence string, text string")
    found = {r.doc_id: r.licence for r in recognise_licences(texts, known).collect()}
    assert found == {i: usual.lower() for i, (_, usual) in enumerate(pairs)}
