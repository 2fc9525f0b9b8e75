import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, keep_id string, mark int, fp double, kept boolean"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeghiklmnorstuvé", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, periodic and odd ones."""
    rng = random.Random(5)
    long = [_words(rng, 120) for _ in range(6)]
    passage = _words(rng, 60)
    out = [*long, long[0], long[0].upper(), long[1].replace(" ", "  ", 3), long[2] + " extra", long[3][10:]]
    out += [f"{_words(rng, 15)} {passage} {_words(rng, 9)}" for _ in range(4)]
    out += ["ab " * 200, "ab " * 201 + "c", "x" * 900, "", " \n\t", None, "É", "é", "one two", "One two", "a\x00b", "😀 " * 90]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as rows, with a repeated row, a null id and columns named like the operators' own."""
    rows = [(i, t, f"s{i % 3}", "x", 1, 0.5, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
