"""Small test corpora. All texts are synthetic, including the toxic examples and the edge-case rows."""

import random
import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from castgauge.llm.tokens import resolve_tokenizer_path
from castgauge.specification import load_sql_statements
from tests.support import create_df

STATEMENTS = load_sql_statements("castgauge.llm")
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ra", "ri", "to", "na", "shi", "mo", "yu"],
    "bb": ["sch", "ber", "ung", "ein", "lich", "pf", "ä", "keit", "ge", "st"],
    "cc": ["пра", "ви", "ло", "сть", "ни", "ка", "ве", "до", "ры", "щу"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! 123 ???",
    "x",
    "nul\x00byte",
    "😀 İstanbul ǅ ß",
    "z" * 20_000,
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "found row score toxic kept digest payload original root node count words group level ids _salt a.b".split()


def generate_text(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame. Rows may omit trailing fields."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 150_000), generate_text(1)], start=1000
        )
    )
    return [*rows, rows[-1], (None, generate_text(2))]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def reference_token_ids(
    file_name: str, texts: Sequence[str | None], eos_id: int
) -> list[list[int]]:
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(file_name)
    ).encode_batch_fast([text or "" for text in texts], add_special_tokens=False)
    return [[*encoding.ids, eos_id] for encoding in encodings]


def as_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def crc32_of(ids: Sequence[int]) -> int:
    return zlib.crc32(as_bytes(ids))
