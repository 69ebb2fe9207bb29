"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, kept string, fp string, rid string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], partitions: int = 3) -> DataFrame:
    """Documents with columns whose names the operators might use themselves."""
    rows = [(i, t, None if n % 7 == 3 else "en", None if n % 5 == 4 else f"s{n % 3}", len(t or ""), "r", "k", "f", "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS).repartition(partitions)


def odd_texts(seed: int = 5, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, repeated ids and rows, ties, one very long text, and near copies."""
    pick = random.Random(seed)
    words = ["alpha", "Beta,", "gamma.", "délta", "ε", "x1", "don't", "naïve", "omega!"]
    text = lambda k: " ".join(pick.choice(words) for _ in range(k))
    rows: list[tuple[int | None, str | None]] = [(i, text(pick.randint(1, 90))) for i in range(n)]
    rows += [(None, None), (n, None), (n + 1, ""), (n + 2, " \n\t "), (None, "alpha"), (0, rows[0][1]), (0, "another text"), (n + 3, rows[5][1])]
    rows += [(n + 4, text(30_000)), (n + 5, "a  b\n c   d\t \n \x1c e  f "), (n + 6, "one"), (n + 7, "one two")]
    base = text(400).split()
    for i in range(12):
        copy = list(base)
        copy[i * 9] = "changed"
        rows.append((n + 10 + i, " ".join(copy)))
    return rows
