"""Small made-up documents with every odd case: no id, no text, repeated rows, repeated ids, clashing columns."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place long, passages string, count long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(rng.choice((1, 2, 9, 80, 400)))) for _ in range(25)]
    edited = []
    for text in base:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "Changed"
        edited.append(" ".join(parts))
    lines = ["\n".join(rng.choice(("Share this", " share THIS\t", "", "É only", "é only", t[:40])) for _ in range(9)) for t in base]
    odd = [None, "", " ", "\n\n", "x", "ab" * 900, "a" * 401, "a  b\tc <|endoftext|> d", "12 !? 34", " ".join(words) * 9]
    return base + edited + lines + odd


@pytest.fixture(scope="session")
def rows():
    out = [(i if i % 11 else None, t, ("en", "fr", None)[i % 3], ("s1", "s1", "s1", "s2", None)[i % 5]) for i, t in enumerate(made_up_texts())]
    return out + out[:4] + [(7, "another text under a used id", "en", "s2")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", 2) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
