"""Helpers for building small test corpora. All words, pages and dialogues are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi ten ru so pel".split(),
    "bb": "zür ach öng wick ärt üb".split(),
    "cc": "да не ро ви жу ско".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "7 + 8",
    "word",
    "É é \x1c\x00 \U0001f600 日本語",
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = """a b anchor bucket component count digest document draw hit_id label position row score
    shard signature size slot term token_ids _rank _raw""".split()


def generate_prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    rng = Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int, words: int = 60) -> str:
    """Generate low-quality text: all-caps exclamations, pipe separators or one repeated word."""
    tokens = generate_prose(seed, words).split()
    return [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:1] * words),
    ][seed % 3]


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    """Create a documents DataFrame with up to two partitions. IDs count from 0 by default."""
    columns = {"doc_id": ids or range(len(texts)), "text": texts}
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(pa.table(columns, schema)).coalesce(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in COLLIDING_COLUMNS})


def collect_by_doc_id(df: DataFrame, column) -> list:
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]


def write_corpus(data_dir: Path, **tables: dict[str, list]) -> str:
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
