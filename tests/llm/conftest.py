"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, kept boolean, component_id string, rank string"


def made_up_texts() -> list[str | None]:
    """Word salads of a small vocabulary: some near copies, exact copies, odd white space, empty and null texts."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts: list[str | None] = []
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.choice([3, 40, 80, 150]))]
        texts.append(" ".join(base))
        for _ in range(draw.randrange(4)):
            changed = list(base)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            texts.append("\n".join([" ".join(changed[:30]), " ".join(changed[30:])]))
    passage = "\n".join(" ".join(draw.choice(words) for _ in range(20)) for _ in range(4))
    texts += [f"{a}\n{passage}\n{b}" for a, b in (("one", "two"), ("three four", "five"), ("six", ""))]
    return [*texts, texts[0], texts[0].upper(), texts[0].replace(" ", " \t\r"), None, "", " ", "\n\n", "a", "A b", "é ü x", "x" * 5000, "same " * 300]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The made-up texts under ids that are not in order, with columns named like those of results."""
    ids = list(range(100, 100 + len(made_up_texts())))
    random.Random(9).shuffle(ids)
    rows = [(i, text, None, "hot", None, "x", None) for i, text in zip(ids, made_up_texts(), strict=True)]
    return spark.createDataFrame([*rows, (None, "no id", "en", None, True, None, None)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def known(odd_docs):
    """The texts by id, nulls as empty, without the row that has no id."""
    return {row.doc_id: row.text or "" for row in odd_docs.collect() if row.doc_id is not None}
