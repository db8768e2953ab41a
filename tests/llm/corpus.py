"""Synthetic text data and helpers for the corpus tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerscope.llm.tables import TABLES
from tests.builders import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "It's  Ünïcode,\u00a0 ΟΔΟΣ İ ß e\u0301 \u0301x\u2003 \x85 \x1c 你好，世界。 🙂🙂!\r\n\r\n",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> !'s 'll 3.14, x_y\x00z  ",
    "same line\nsame line\n \n \nsame line \n",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = """row runs edit size count length piece offset sequence_id other other_text
    class_id bucket window shingles verdict kept host path features label score""".split()

_STOP_WORDS = "the of and to in is".split()
_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré ñu".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce different text."""
    random = Random(seed)

    def generate_word() -> str:
        if random.random() < 0.25:
            return random.choice(_STOP_WORDS)
        punctuation = random.choices(["", ",", "."], [16, 1, 2])[0]
        return "".join(random.choices(_SYLLABLES, k=random.randint(2, 4))) + punctuation

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with tokens unique to the seed."""
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    records = [
        (doc_id, text, "en", "web", len(text) if text else None)
        for doc_id, text in rows
    ]
    return create_df(TABLES["documents"], records)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("own") for name in (*CLASHING_COLUMNS, "dotted.name")}
    )
