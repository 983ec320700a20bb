"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_sentence(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, a very long text, a duplicate row and a duplicate id."""
    rng = Random(0)
    duplicate_row = (5, random_sentence(rng, 40), "web")
    return [
        (0, None, "web"),
        (1, "", None),
        (2, " \t\n", "books"),
        (None, random_sentence(rng, 30), "web"),
        (None, None, None),
        (3, random_sentence(rng, 120_000), "books"),
        (4, "😀 İß é\x00", ""),
        duplicate_row,
        duplicate_row,
        (6, "one", "web"),
        (6, "another text under the same id", "web"),
    ]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns({name: lit("kept") for name in (*column_names, "a.b")})


def preserves_columns(df: DataFrame, *column_names: str) -> bool:
    values = (
        df.select(*(f"`{name}`" for name in (*column_names, "a.b")))
        .distinct()
        .collect()
    )
    return values == [("kept",) * (len(column_names) + 1)]
