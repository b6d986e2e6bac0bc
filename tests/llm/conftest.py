"""A small corpus with odd rows, invented for these tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, n_lines string, score string, _part int"


def prose(rng: random.Random, words: int) -> str:
    parts = ["Tor", "val", "mi", "ren", "sko", "ut", "ela", "dra", "pin", "osk"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def corpus() -> dict[int, str | None]:
    rng = random.Random(5)
    shared = "  This very long line stands in many of the documents, word for word. "
    twice = prose(rng, 12)
    texts: list[str | None] = [None, "", " ", "\n\n", "...", "Ünï çødé", "a", "A b c", "x" * 5000]
    texts += [f"{prose(rng, rng.randint(5, 60))}\n{shared}\n{prose(rng, 5)}" for _ in range(6)]
    texts += [shared.upper(), f"{shared}\n{shared}\t", shared.replace("very", "VERY")]
    texts += [f"{twice} {prose(rng, 30)} {twice} {twice}", f"{twice}\n{twice}\n{twice}"]
    copy = prose(rng, 300)
    texts += [copy.split(" ", k)[k] for k in range(1, 8)]
    texts += [copy, copy, copy.replace("Tor", "tor"), copy + " ende", copy.replace(" ", "\n")]
    # Personal data invented for the test.
    texts += [
        "Write to a.b+c@mail.example.com_x@d.example or call +49 (30) 1234-567. Or a@b, @x.y",
        "Hosts 10.0.0.1.2.3.4.5 and 256.1.1.1, 001.002.003.004; card 4111 1111-1111 1111 5 or 4111111111111111",
        "é 4111 1111 1111 1112 +12 34 +1 555 555 5555 5 55 (030) 123 45 67 " + "1 " * 40,
    ]
    long = " ".join([prose(rng, 3000)] * 3)
    texts += [long, long + " ende", "anfang " + long]
    texts += [prose(rng, rng.randint(1, 400)) for _ in range(30)]
    return {3 * i - 6: text for i, text in enumerate(texts)}


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return corpus()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The corpus with columns whose names clash with those that operators add."""
    rows = [(i, text, "xx" if i % 2 else None, "own", "own", 7) for i, text in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
