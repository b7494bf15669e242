"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carestrata.operators.frames import create_local_df

# Edge cases: null, blank, very short, non-ASCII, and unusual separators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "É é 😀\u00a0x\u2003y",
    "a\x00b\x1cc\vd\fe",
    "\ufeff1 2 3",
]

# Column names that the operators use themselves, plus two that require quoting.
COLLIDING_COLUMN_NAMES = (
    "key row shard serial size first node root position count score fingerprint tree pii spans "
    "n_words n_hit hits item_ids lang_pred n_trigrams length offset piece toxic features turns "
    "layout formatted component_id text_hash a.b `c"
).split()


def documents(
    spark: SparkSession, texts: Sequence, ids: Iterable | None = None
) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_cols = (name for name in COLLIDING_COLUMN_NAMES if name not in df.columns)
    return df.select("*", *(lit("mine").alias(name) for name in extra_cols))


def random_words(rng: random.Random, count: int, vocab_size: int = 10_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
