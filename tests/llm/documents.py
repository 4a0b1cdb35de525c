"""Made-up documents for the tests: copies, shared passages, nulls, empty and long texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string, words int, first int, size int, rank int, best string"


def rows(seed=1, count=60):
    """(doc_id, text, lang, source) tuples; ids are shuffled and have gaps."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéñß") for _ in range(rng.randint(1, 6))) for _ in range(300)]

    def words(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", ".", "\n", "\t"]) for _ in range(n))

    passage, line = words(70), words(8).replace("\n", " ")
    texts = [None, "", " \n\t ", "one", "one", "TWO words", "two words", words(4000)]
    while len(texts) < count:
        kind = rng.randrange(6)
        own = words(rng.randint(1, 150))
        if kind == 0:
            texts.append(rng.choice(texts))
        elif kind == 1:
            texts.append(f"{own} {passage} {words(5)}")
        elif kind == 2:
            texts.append((rng.choice(texts) or "") + " end")
        elif kind == 3:
            texts.append(f"{own}\n{line}\n{line}\n{words(3)}")
        else:
            texts.append(own)
    ids = rng.sample(range(-5, 10 * count), count)
    return [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "b", "b", "é", None])) for i, t in zip(ids, texts, strict=True)]


def frame(spark, data):
    """The rows as a table with further columns, whose names the operators use inside."""
    full = [(i, t, lang, source, None if t is None else len(t), "x", 7, 7, 7, 7, None) for i, t, lang, source in data]
    return spark.createDataFrame(full, SCHEMA).repartition(5)
