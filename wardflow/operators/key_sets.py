"""Bitmap-based comparison of the integer keys of two large tables, without shuffling their rows.

Keys are encoded as bits, with one *word* per 64 consecutive values, and each task pre-aggregates its words before
the shuffle. The result is exact for any keys: sparse keys take a word each, and nearby or duplicate keys share one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr
from pyspark.sql.types import IntegralType

from wardflow.operators.frames import union_all
from wardflow.operators.sizes import fits_broadcast
from wardflow.sources.scratch import stage, stage_measured


@dataclass(frozen=True)
class KeySet:
    """Values of the column ``key``, stored as bitmap ``words``. Membership tests on a small set need no shuffle."""

    key: str
    words: DataFrame

    @property
    def is_small(self) -> bool:
        """Whether the bitmap can be broadcast."""
        return fits_broadcast(self.words)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the row's key is in the set (false for null keys)."""
        joined = rows.join(self.words, expr(f"{_word(self.key)} = _word"), "left")
        is_member = expr(f"coalesce(_bits & {_bit_mask_sql(self.key)}, 0) != 0")
        return joined.withColumn(name, is_member).drop("_word", "_bits")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` to these keys before a join. No-op if the set is too large to broadcast."""
        return (
            self.mark(rows, "_wanted").filter("_wanted").drop("_wanted")
            if self.is_small
            else rows
        )


@dataclass(frozen=True)
class KeyOverlap:
    """The result of :func:`compare_keys`. If ``is_unique``, no input key is duplicated in the table.

    ``children`` holds each child table's overlap with the table after the input keys are inserted.
    """

    key: str
    words: DataFrame
    is_unique: bool
    children: Mapping[str, KeyOverlap] = field(default_factory=dict)

    def present(self) -> DataFrame:
        """Return the distinct input keys that exist in the table."""
        return self._unpacked("wanted & held", "present-keys")

    def absent(self) -> DataFrame:
        """Return the distinct non-null input keys that are missing from the table."""
        return self._unpacked("wanted & ~held", "absent-keys")

    def present_set(self) -> KeySet:
        """Return the :meth:`present` keys as a bitmap."""
        return _materialize_key_set(self.key, self.words, "wanted & held")

    def absent_set(self) -> KeySet:
        """Return the :meth:`absent` keys as a bitmap."""
        return _materialize_key_set(self.key, self.words, "wanted & ~held")

    def _unpacked(self, bits_sql: str, stage_name: str) -> DataFrame:
        keys = (
            self.words.selectExpr("word", f"{bits_sql} AS bits")
            .filter("bits != 0")
            .selectExpr("*", "explode(sequence(0, 63)) AS place")
            .filter("getbit(bits, place) = 1")
            .selectExpr(f"shiftleft(word, 6) | place AS {self.key}")
        )
        return stage(keys, stage_name)


def _word(key: str) -> str:
    return f"shiftright(bigint({key}), 6)"


def _bit_mask_sql(key: str) -> str:
    return f"shiftleft(1L, int({key} & 63))"


def _packed(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.selectExpr(f"{_word(key)} AS word", f"{_bit_mask_sql(key)} AS {name}")


def _repeated(bit_col: str) -> Column:
    seen = f"bit_or({bit_col})"
    even = f"bit_or({bit_col}) & ~bit_xor({bit_col})"
    return expr(
        f"if(count({bit_col}) = bit_count({seen}) + bit_count({even}), {even}, {seen}) AS repeated"
    )


def _materialize_key_set(key: str, words: DataFrame, bits_sql: str) -> KeySet:
    nonzero_words = words.selectExpr("word AS _word", f"{bits_sql} AS _bits").filter(
        "_bits != 0"
    )
    return KeySet(
        key,
        stage(
            nonzero_words.sortWithinPartitions("_word"), "key-set", compression="zstd"
        ),
    )


def should_use_bitmap(rows: DataFrame, key: str) -> bool:
    """Return whether ``key`` is an integer column and ``rows`` is too large to broadcast."""
    return isinstance(rows.schema[key].dataType, IntegralType) and not fits_broadcast(
        rows
    )


def should_compare_bitmaps(rows: DataFrame, table: DataFrame, key: str) -> bool:
    """Return whether both sides have integer keys and are too large to broadcast."""
    return should_use_bitmap(rows, key) and should_use_bitmap(table, key)


def build_key_set(rows: DataFrame, key: str) -> KeySet:
    """Build a bitmap of the keys in ``rows``."""
    words = _packed(rows, key, "bit").groupBy("word").agg(expr("bit_or(bit) AS seen"))
    return _materialize_key_set(key, words, "seen")


def find_candidate_duplicate_keys(
    rows: DataFrame, key: str, overlap: KeyOverlap | None = None
) -> KeySet:
    """Return a set containing every duplicate key in ``rows``, possibly with a few false positives.

    A key that occurs an even number of times cancels out of its word's XOR. If one extra row per such key does
    not account for the word's row count, some key occurs three or more times, so all keys in the word are included.
    Pass the ``overlap`` from :func:`compare_keys` with ``find_repeats`` to avoid rescanning the rows.
    """
    words = (
        overlap.words
        if overlap
        else _packed(rows, key, "bit").groupBy("word").agg(_repeated("bit"))
    )
    return _materialize_key_set(key, words, "repeated")


def count_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with the ``row_count`` and the exact number of non-null ``distinct_keys``."""
    return (
        _packed(rows, key, "bit")
        .groupBy("word")
        .agg(expr("count(*) AS size"), expr("bit_count(bit_or(bit)) AS keys"))
        .selectExpr(
            "coalesce(sum(size), 0) AS row_count",
            "coalesce(sum(keys), 0) AS distinct_keys",
        )
    )


def compare_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    find_repeats: bool = False,
    children: Mapping[str, DataFrame] | None = None,
) -> KeyOverlap:
    """Determine which keys of ``rows`` exist in ``table``, in a single pass over each key column.

    For rows about to be inserted into the table, the same pass can detect duplicate keys (``find_repeats``)
    and check the foreign keys by which the named ``children`` reference the table.
    """
    child_probes = {
        f"wanted_by_{name}": child for name, child in (children or {}).items()
    }
    probes = {"wanted": rows, **child_probes}
    words = (
        union_all(
            _packed(side, key, name) for name, side in {**probes, "held": table}.items()
        )
        .groupBy("word")
        .agg(
            *(expr(f"bit_or({name}) AS {name}") for name in probes),
            expr("coalesce(bit_or(held), 0) AS held"),
            expr("count(held) > bit_count(bit_or(held)) AS has_repeats"),
            *([_repeated("wanted")] if find_repeats else []),
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in probes))
    )
    words, counts = stage_measured(words, "key-words", repeats=count_if("has_repeats"))
    is_unique = not counts["repeats"]

    def build_child_overlap(name: str) -> KeyOverlap:
        after_insert = words.selectExpr(
            "word", f"wanted_by_{name} AS wanted", "held | coalesce(wanted, 0) AS held"
        )
        return KeyOverlap(key, after_insert, is_unique)

    return KeyOverlap(
        key,
        words,
        is_unique,
        {name: build_child_overlap(name) for name in children or ()},
    )
