"""Small document tables for the tests, with odd rows among them."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **extra):
    """Documents numbered from 0; every fifth has null in its other columns.
    Columns named like the operators' own must pass through untouched."""
    rows = [
        (i, t, None if i % 5 == 4 else "en", None if i % 5 == 4 else f"src{i % 3}", None, "mine", i, 0.5)
        for i, t in enumerate(texts)
    ]
    schema = f"{DOCUMENTS}, row string, spans long, found double"
    return spark.createDataFrame(rows, schema)


def mixed_texts(parts: list[str], count: int = 300, seed: int = 7) -> list[str | None]:
    """Random joins of ``parts``, from empty to long, and a null."""
    rng = random.Random(seed)
    sizes = [0, 1, 2, 6, 25, 400]
    return [None, "", *("".join(rng.choice(parts) for _ in range(rng.choice(sizes))) for _ in range(count))]
