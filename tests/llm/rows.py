"""Small document tables for the tests of the text operators."""

import random

SCHEMA = """doc_id LONG, text STRING, source STRING, row STRING, key STRING, digest STRING, body STRING, size STRING,
            fp STRING, kept STRING, place STRING, words STRING, n STRING"""
COLUMNS = [c.split()[0] for c in SCHEMA.split(",")]

WORDS = "the of and to in is that river stone light green house every morning carries water across old bridge".split()

# Made up for the tests: null, empty and blank texts, unusual white space and characters, repeated
# lines and windows, one very long text, and a few repeated rows.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b", "a  b", "a\tb", " a b", "A b", "a b", "x\x1cy z",
    "日本語 テスト \U0001f642", "don't stop", "<|endoftext|> inside", "one two three four five one two three four five",
    "same line\nsame line\n\nother", "w" * 3000, "ha " * 400, "the river and the stone " * 3000,
]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def table(spark, texts, sources=("a", "b", None)):
    """One row per text; the columns after source only have names that the operators use themselves."""
    rows = [(i, t, sources[i % len(sources)], *["x"] * (len(COLUMNS) - 3)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_table(spark):
    docs = table(spark, ODD_TEXTS + [prose(i, 40 + i) for i in range(12)] + [prose(3, 43)])
    return docs.union(docs.where("doc_id in (3, 21)")).union(docs.where("doc_id = 22").selectExpr(
        "CAST(null AS LONG) doc_id", *COLUMNS[1:]))
