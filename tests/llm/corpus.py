"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ("th", "ing", "wh", "er", "st", "ble", "ea", "nd"),
    "south": ("ción", "ll", "ue", "os", "ña", "do", "rr", "ja"),
    "east": ("ж", "ов", "ски", "на", "пр", "ет", "ый", "да"),
}


def generate_text(seed: int, num_words: int = 80, lang: str = "north") -> str:
    """Generate text in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 ... !!!",
    "one",
    "Two WORDS",
    "\ufeffÉa\u00a0b İ e\u0301 😀𝔘 ▁x \x00 漢字\u2028ΟΔΟΣ \x1cend\r\n",
    "  </s> <|endoftext|> it's   spaced  ",
    "again and again " * 40,
    "x" * 30_000,
    generate_text(1, 25_000),
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame with the schema ``ddl`` from positional rows."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "a.b c")})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def sample(data_dir: str, table: str = "documents") -> list[dict]:
    """Read all rows of a table in ``data_dir`` as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
