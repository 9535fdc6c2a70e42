"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Document, token and byte counts are additive, so a batch of changes can be applied without
rescanning the corpus: an insert adds a document's counts, a delete subtracts them, and a revision
does both. Persist the counted rows to avoid tokenizing them again for a later delete or revision.
"""

import base64
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache, reduce
from itertools import islice
from pathlib import PurePath

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from emberwatch.llm.batches import use_small_batches
from emberwatch.llm.vocabularies import read_vocabulary
from emberwatch.operators.frames import create_small_dataframe
from emberwatch.sources.files import Location
from emberwatch.sources.store import StoredResult

# Pre-tokenization pattern that byte-level BPE uses to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's splitter overflows on a million consecutive spaces, so pre-split texts over this limit.
_MAX_SPLITTER_CHARACTERS = 500_000

DIMENSIONS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{d} string" for d in DIMENSIONS), *(f"{m} long" for m in MEASURES)]
)
_BATCHES_SCHEMA = "batch_id string"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. Any change that could affect token counts changes ``version``."""

    version: str
    ranks: bytes = field(repr=False)
    pattern: str

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        ranks = read_vocabulary(path)
        fingerprint = hashlib.sha256(pattern.encode() + ranks).hexdigest()[:12]
        return cls(f"{PurePath(path).stem}@{fingerprint}", ranks, pattern)

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text. Build it once per task."""
        entries = self.ranks.split()
        ranks = dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2])))

        @cache
        def get_encoding(pattern: str) -> Encoding:
            return Encoding(
                self.version, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )

        def count(text: str) -> int:
            if len(text) <= _MAX_SPLITTER_CHARACTERS:
                return len(get_encoding(self.pattern).encode_ordinary(text))
            parts = (match[0] for match in regex.finditer(self.pattern, text))
            return sum(map(len, map(get_encoding("(?s).+").encode_ordinary, parts)))

        return count


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add the ``tokenizer`` version and the ``n_tokens`` and ``n_bytes`` of each full text.

    Null or empty text counts as 0, and special token strings are treated as ordinary text.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = tokenizer.counter()
        for texts in batches:
            yield pa.array([count(text.as_py() or "") for text in texts], pa.int64())

    return docs.withColumns(
        {
            "tokenizer": F.lit(tokenizer.version),
            "n_tokens": count_tokens_udf(F.make_valid_utf8(text_column)),
            "n_bytes": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long"),
        }
    )


def inserts(counted: DataFrame) -> DataFrame:
    """Return deltas that add counted rows to the totals. Requires the ``DIMENSIONS`` columns."""
    return _to_signed_deltas(counted, 1)


def deletes(counted: DataFrame) -> DataFrame:
    """Return deltas that subtract counted rows from the totals."""
    return _to_signed_deltas(counted, -1)


def compute_revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for rows whose text, source, language or tokenizer has changed."""
    return deletes(before).union(inserts(after))


class TokenRollup:
    """Persisted totals that apply each delta batch exactly once. Supports one writer at a time.

    A commit writes the new totals together with the ids of all applied batches, and neither is
    visible until the version is complete. It is safe to retry a commit after a crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._stored = StoredResult(Location(spark, path))

    def totals(self) -> DataFrame:
        """Return the ``MEASURES`` grouped by the ``DIMENSIONS``.

        A null source or language forms its own group. All rows are counted, including duplicates,
        and other columns are ignored. Groups whose totals are all zero are omitted. If deletes
        arrive before their inserts, the group's totals are negative until the inserts arrive.
        """
        return self._read("totals", _TOTALS_SCHEMA)

    def commit(self, batch_id: str, *deltas: DataFrame) -> bool:
        """Apply a possibly empty batch. If its id is already committed, skip and return False."""
        batches = self._read("batches", _BATCHES_SCHEMA)
        if not batches.filter(F.col("batch_id") == batch_id).isEmpty():
            return False
        combined = reduce(DataFrame.unionByName, deltas, self.totals())
        sums = combined.groupBy(*DIMENSIONS).agg(*(F.sum(m).alias(m) for m in MEASURES))
        totals = sums.filter(" OR ".join(f"{measure} != 0" for measure in MEASURES))
        applied = batches.union(
            create_small_dataframe(self._spark, [(batch_id,)], _BATCHES_SCHEMA)
        )

        def write_version(folder: Location) -> None:
            totals.write.parquet((folder / "totals").path)
            applied.coalesce(1).write.parquet((folder / "batches").path)

        self._stored.commit(write_version)
        return True

    def follow(self, counts: StoredResult) -> bool:
        """Commit the delta between the latest version of the stored counts and the previous one.

        Must be called for every version before the next is written. Repeated calls are idempotent.
        """
        versions = list(islice(counts.newest_first(), 2))
        deltas = [
            to_deltas(version.read())
            for to_deltas, version in zip((inserts, deletes), versions)
        ]
        return bool(versions) and self.commit(versions[0].folder.name, *deltas)

    def _read(self, table: str, schema: str) -> DataFrame:
        version = self._stored.newest()
        if version is None:
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet((version.folder / table).path)


def _to_signed_deltas(counted: DataFrame, sign: int) -> DataFrame:
    return counted.select(
        *(F.col(dimension).cast("string") for dimension in DIMENSIONS),
        F.lit(sign).cast("long").alias("n_documents"),
        *(
            (F.col(measure).cast("long") * sign).alias(measure)
            for measure in MEASURES[1:]
        ),
    )
