"""Small documents with odd rows: all texts are made up for the tests."""

from __future__ import annotations

import random

# Names that the operators use inside, to show that such columns don't get in their way.
SCHEMA = "doc_id long, text string, lang string, found string, kept string, fingerprint string, text_hash string, row string"
WORDS = "amber birch cedar delta ember fjord grove hazel inlet jetty knoll larch maple north ocean pearl quartz river stone tulip".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(words))


ODD_TEXTS = {
    -1: None,
    -2: "",
    -3: " \t\n ",
    -4: "\n\n",
    -5: "…—!? 123",
    -6: "naïve ÉCOLE café",
    -7: "x" * 3000,
    -8: prose(99, 20_000),
    -9: "'s it's '' 'll\r\n done  ",
}


def documents(spark, texts: dict | list, lang: str | None = "en"):
    """Documents from texts by id, or from (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, lang, "f", "k", "p", "h", "r") for i, t in pairs], SCHEMA)


def odd_documents(spark):
    """Odd texts, a repeated row, an id with two texts, and rows without an id."""
    return documents(spark, [*ODD_TEXTS.items(), (-2, ""), (7, prose(1)), (7, prose(1)), (7, prose(2)), (None, prose(3)), (None, None)])
