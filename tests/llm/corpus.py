"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row digest node size score position content text_sha256 length count".split()
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünï cödé text \U0001f600 \x00"),
    (9007, "a repeated row"),
    (9007, "a repeated row"),
    (9008, "one id"),
    (9008, "with two texts"),
    (None, "no id at all"),
    (None, None),
]

_SYLLABLES = "ka lo mi ne su ra ti vo be du fé gü".split()


def create_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def with_conflicting_columns(df):
    extra_columns = {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "odd.name": create_map(lit("a"), lit(1))})


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def junk(num_words: int, seed: int) -> str:
    """Generate low-quality text: symbol spam for odd seeds, all caps for even seeds."""
    words = random_words(num_words, seed)
    return " ".join(f"{word}$$$" if seed % 2 else f"{word.upper()}!!" for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def to_multiset(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison, keeping duplicates."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
