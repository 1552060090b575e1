"""Small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no\u00a0break\u2003here \x00 \x1c\x85 é É 漢字 😀",
    "x" * 5000,
    "la " * 3000,
    "\r\nfirst line\r\nfirst line\r\n\n \nlast ",
]
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "block document draw key label mask offset owner place position row seed shard size spans weight".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(rng: Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.randrange(10**6)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns that must not affect operators."""
    extra_columns = {
        name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return (
        make_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )
