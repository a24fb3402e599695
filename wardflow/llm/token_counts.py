"""Incrementally maintained token totals by source, language and tokenizer version.

A corpus is tokenised once. After that, each batch of changes is aggregated into signed deltas and added to the
stored totals, so the cost of an update scales with the batch size rather than the corpus size.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import cycle
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode_outer,
    expr,
    lit,
    make_valid_utf8,
    map_from_arrays,
)
from pyspark.sql.types import StructType

from wardflow.sources.store import BatchMetadata, Table, write_parquet

# The sign each change type contributes to the totals. A revision is two rows: its pre-image and its post-image.
CHANGE_SIGNS = {"insert": 1, "delete": -1, "revise_from": -1, "revise_to": 1}

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
TOTAL_COLUMNS = ["n_documents", "n_tokens", "n_bytes"]

# Vocabularies are broadcast, so their file size is capped.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenisation pattern that .tiktoken vocabularies apply before byte-pair merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A whitespace run that the pattern treats as one piece but that is too long for the tokenizer's regex engine.
_LONG_RUN = 100_000
_LONG_SPACE = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_LONG_RUN},}})(?![\S\x1c-\x1f])"
)


class Vocabulary(NamedTuple):
    """A tokenizer file, uniquely identified by a ``version`` made of its name and a hash of its ``content``."""

    version: str
    kind: str
    content: bytes

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function. It adds no special tokens and treats any in the input as plain text."""
        if self.kind == ".tiktoken":
            return _rank_file_counter(self.content)
        if self.kind == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _rank_file_counter(content: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str) -> int:
        parts = _LONG_SPACE.split(text) if len(text) >= _LONG_RUN else [text]
        patterns = cycle([SPLIT_PATTERN, r"\s+"])
        return sum(
            len(get_encoding(pattern).encode_ordinary(part))
            for part, pattern in zip(parts, patterns)
        )

    return count_tokens


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``.tiktoken`` rank file, a ``.json`` tokenizer or a SentencePiece ``.model`` on the driver only."""
    path = Path(path)
    if (
        path.suffix not in (".tiktoken", ".json", ".model")
        or path.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"{path} is not a tokenizer file of a known kind and at most {MAX_VOCABULARY_BYTES} bytes."
        )
    content = path.read_bytes()
    return Vocabulary(
        f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}", path.suffix, content
    )


def token_counts(
    spark: SparkSession, vocabularies: Sequence[Vocabulary], text: Column | str = "text"
) -> Column:
    """Return a map column from vocabulary version to untruncated token count. Null or empty text counts as 0."""
    broadcast_vocabularies = spark.sparkContext.broadcast(
        [tuple(vocabulary) for vocabulary in vocabularies]
    )

    @arrow_udf("array<bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = [
            Vocabulary(*fields).counter() for fields in broadcast_vocabularies.value
        ]
        for batch in batches:
            texts = (scalar.as_py() or "" for scalar in batch)
            yield pa.array(
                [[counter(value) for counter in counters] for value in texts],
                pa.list_(pa.int64()),
            )

    versions = lit([vocabulary.version for vocabulary in vocabularies])
    return map_from_arrays(versions, count(make_valid_utf8(text)))


class TokenRollup:
    """Token totals stored in the ``root`` directory. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        total_fields = (
            f"{prefix}{name} bigint"
            for prefix in ("", "added_")
            for name in TOTAL_COLUMNS
        )
        schema_ddl = ", ".join(
            [*(f"{name} string" for name in GROUP_COLUMNS), *total_fields]
        )
        self._table = Table(spark, root, StructType.fromDDL(schema_ddl))

    def commit(
        self, batch_id: str, changes: DataFrame, vocabularies: Sequence[Vocabulary]
    ) -> bool:
        """Atomically apply a batch of ``changes`` to the totals. Return False if it was already committed.

        Each row has a ``change`` from :data:`CHANGE_SIGNS` and a document's ``source``, ``lang`` and ``text``.
        Null sources and languages form their own groups, null text counts as a document with no tokens, and
        rows are not deduplicated. An empty batch is recorded as a no-op. A batch with an unknown change type,
        or one that would subtract more than a group contains, raises ``ValueError`` and is not recorded.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_id):
            raise ValueError(
                "A batch id consists of letters, digits, dots, hyphens and underscores."
            )
        if self._table.find(batch_id):
            return False
        deltas = _signed_totals(changes, vocabularies)
        current_totals = self.totals().selectExpr(
            "*", *(f"0L AS added_{name}" for name in TOTAL_COLUMNS), "0L AS unknown"
        )
        updated_totals = (
            current_totals.unionByName(
                deltas.selectExpr(
                    "*", *(f"{name} AS added_{name}" for name in TOTAL_COLUMNS)
                )
            )
            .groupBy(*GROUP_COLUMNS)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in current_totals.columns
                    if name not in GROUP_COLUMNS
                )
            )
        )

        def write_and_validate(path: str) -> BatchMetadata:
            underflow_condition = f"least({', '.join(TOTAL_COLUMNS)}) < 0 OR n_documents = 0 AND greatest(n_tokens, n_bytes) > 0"
            metrics = write_parquet(
                updated_totals,
                path,
                unknown=F.sum("unknown"),
                overdrawn=count_if(expr(underflow_condition)),
            )
            if metrics["unknown"]:
                raise ValueError(
                    f"Batch {batch_id} has changes other than {', '.join(CHANGE_SIGNS)}."
                )
            if metrics["overdrawn"]:
                raise ValueError(f"Batch {batch_id} takes away what was never counted.")
            return {"rows": metrics["rows"]}

        self._table.add(batch_id, write_and_validate)
        return True

    def batch_ids(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [batch.label for batch in self._table.batches()]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the totals of non-empty groups, either the latest or as of a given batch. Reads one directory."""
        return (
            self._after(as_of)
            .filter("n_documents > 0")
            .select(*GROUP_COLUMNS, *TOTAL_COLUMNS)
        )

    def delta(self, batch_id: str) -> DataFrame:
        """Return the signed net change for each group that a batch changed."""
        deltas = self._after(batch_id).selectExpr(
            *GROUP_COLUMNS, *(f"added_{name} AS {name}" for name in TOTAL_COLUMNS)
        )
        return deltas.filter(" OR ".join(f"{name} != 0" for name in TOTAL_COLUMNS))

    def _after(self, batch_id: str | None) -> DataFrame:
        matching_batches = [
            batch for batch in self._table.batches() if batch_id in (None, batch.label)
        ]
        if batch_id is not None and not matching_batches:
            raise KeyError(batch_id)
        return self._table.read(matching_batches[-1:])


def _signed_totals(changes: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Sum signed changes per group. Partial aggregation shuffles one row per group and task, regardless of skew."""
    sign_sql = (
        "CASE change "
        + " ".join(
            f"WHEN '{change}' THEN {sign}L" for change, sign in CHANGE_SIGNS.items()
        )
        + " ELSE 0L END"
    )
    return (
        changes.select(
            *(col(name).cast("string") for name in ("source", "lang")),
            expr(f"{sign_sql} AS sign"),
            expr("coalesce(octet_length(text), 0) AS bytes"),
            token_counts(changes.sparkSession, vocabularies).alias("counts"),
        )
        .select("*", explode_outer("counts").alias("tokenizer", "tokens"))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            expr("sum(sign) AS n_documents"),
            expr("sum(sign * tokens) AS n_tokens"),
            expr("sum(sign * bytes) AS n_bytes"),
            expr("count_if(sign = 0) AS unknown"),
        )
    )
