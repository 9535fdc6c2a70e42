"""Small corpora for tests. All texts, pages and benchmark items are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators.frames import create_small_dataframe
from tests.support import rows

# Names that the operators use for temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "doc_key",
    "row",
    "_0",
    "_salt",
    "_word",
    "length",
    "ranges",
    "a.b",
    "x`y",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qi ro su ta ve wi xo yü za".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text) pairs with nulls, empty and long texts, duplicate ids and duplicate rows."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 90)
    null_id_text = random_text(rng, 80)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "\0\N{GRINNING FACE}"),
        (-5, random_text(rng, 60_000)),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-6, random_text(rng, 70)),
        (None, null_id_text),
        (-7, null_id_text),
        (None, random_text(rng, 30)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession, pairs: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ids and texts, plus ``CONFLICTING_COLUMNS`` set to their own names."""
    docs = create_small_dataframe(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def results(df: DataFrame, *columns: str) -> Counter:
    """Assert that the conflicting columns are preserved, then count value tuples of ``columns``."""
    records = rows(df)
    assert all(row[name] == name for row in records for name in CONFLICTING_COLUMNS)
    return Counter(
        tuple(_to_hashable(row[name]) for name in columns) for row in records
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
