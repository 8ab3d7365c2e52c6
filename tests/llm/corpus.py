"""Small test corpora. All text, both clean and low-quality, is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm.text import WORD_PATTERN
from tests.building import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "no break inside \x1c \x85 \x00",
    "  two  spaces \n\n and it's  'quoted'  ",
    "경기 😀 İstanbul ÉCOLE é <|endoftext|>  <|endoftext|> x",
    "a\na\n \n \na \r\na\n",
    "x" * 70_000,
]
# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "row text_hash count size block _block label order score kept lines cuts queue ids kind value start "
    "tile leader component_id document copy stretches buckets rank part span position a.b"
).split()

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ön ça".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def prose(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text by adding symbols, uppercasing or repeating words."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}$$$",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} {word} {word}",
        ]
    )
    return " ".join(map(corrupt_word, prose(rng, words).split()))


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs in which every fourth text is low-quality."""
    rng = random.Random(seed)
    return [
        ((prose if n % 4 else junk)(rng, rng.randint(30, 200)), int(n % 4 > 0))
        for n in range(count)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CLASHING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text, source) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(make_dataframe(spark, rows, DOCUMENTS_SCHEMA))


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
