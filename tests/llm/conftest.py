import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta") for b in ("n", "ran", "vel", "dor", "shi", "pé")]


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents with copies, shared passages, odd characters, and odd rows."""
    draw = random.Random(5)

    def prose(n):
        return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", ".\n"]) for _ in range(n))

    passage = prose(60)
    texts = [prose(draw.randint(1, 150)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5][:-1] + "!", texts[7].upper()]
    texts += [prose(20) + passage + prose(20) for _ in range(5)] + [passage, passage[3:]]
    texts += [None, "", " \n\t ", "é", "a" * 3000, "ab" * 800, "x" + "a" * 200, "\x00" * 60 + "end", "\x00" * 60, prose(4000)]
    return [(i * 3, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with columns whose names an operator might want for itself."""
    rows = [(i, text, "x", 1, "y") for i, text in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, size int, _range string").repartition(4)
