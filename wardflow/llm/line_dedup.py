"""Line-level deduplication across a corpus, by exact match or bounded edit distance.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each (Mor and Fraenkel,
1982). Candidate pairs are therefore found by joining on hashed deletion variants, then verified by edit distance.
Three optimizations keep the cost proportional to the corpus size without losing matches:

- Identical lines are first deduplicated to their earliest occurrence.
- ``k`` edits leave at least one of a line's ``k + 1`` segments intact, so segments serve as blocking keys. A line
  that shares no segment with another has no neighbours and needs no variants (Li, Deng, Wang and Feng, 2011).
- Lines that produce a variant by deleting the same positions form a *cell* and are interchangeable as neighbours.
  A line is compared only with the earliest line of each cell, rather than all lines that share the variant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    monotonically_increasing_id,
    posexplode,
    split,
    udf,
    when,
)

from wardflow.llm.arrays import (
    split_into_blocks,
    sizes_to_offsets,
    parent_indices,
    record_batch,
    mix64,
)
from wardflow.llm.frames import (
    DOCUMENT_KEY,
    arrow_schema,
    join_as_struct,
    settle,
    select_keyed_texts,
    unique_column_name,
)
from wardflow.operators.joins import lookup

MAX_EDITS = 1
MIN_CHARS = 10

_VARIANTS_SCHEMA = "rank bigint, variant bigint, cell bigint"
_VARIANT_BLOCK_BYTES = 2**17
# Base of the polynomial hash; any large odd number works.
_HASH_BASE = 0xD6E8FEB86659FD93


def find_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each line that duplicates an earlier line.

    ``earlier_doc_id`` and ``earlier_line_no`` identify the earliest match, which may itself be a duplicate, and
    ``edits`` is the Levenshtein distance to it. Lines are split on line feeds, numbered from 0, and ordered by
    ``doc_id`` (nulls first), text hash and line number. Lines shorter than ``min_chars`` only match exactly, and
    blank lines never match. Rows with the same id and text are treated as one document.

    A line of ``n`` characters has about ``n ** max_edits`` variants, so use ``max_edits > 1`` only for short lines.
    """
    return _find_duplicate_positions(
        select_keyed_texts(documents), max_edits, min_chars
    ).selectExpr(
        "place.doc_id",
        "place.line_no",
        "earlier.doc_id AS earlier_doc_id",
        "earlier.line_no AS earlier_line_no",
        "edits",
    )


def drop_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the lines reported by :func:`find_duplicate_lines` from ``text``, keeping every document.

    Adds or replaces the ``n_lines_removed`` column. Null text stays null, and text that loses every line becomes empty.
    """
    lines_to_remove = (
        _find_duplicate_positions(select_keyed_texts(documents), max_edits, min_chars)
        .select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("line_no").alias("line_nos"))
    )
    joined, removed_col = join_as_struct(
        documents, settle(lines_to_remove, "removed-lines")
    )
    lines_col = unique_column_name(joined, "lines")
    retained_sql = f"transform(array_except(sequence(0, size({lines_col}) - 1), {removed_col}.line_nos), line_no -> {lines_col}[line_no])"
    return (
        joined.withColumn(
            lines_col, when(col(removed_col).isNotNull(), split("text", "\n"))
        )
        .withColumn(
            "text",
            expr(f"if({removed_col} IS NULL, text, array_join({retained_sql}, '\\n'))"),
        )
        .withColumn(
            "n_lines_removed",
            expr(f"bigint(coalesce(array_size({removed_col}.line_nos), 0))"),
        )
        .drop(removed_col, lines_col)
    )


def _find_duplicate_positions(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each duplicate line's position (``place``), earliest match (``earlier``) and distance (``edits``)."""
    if not 0 <= 2 * max_edits < min_chars:
        raise ValueError(
            "max_edits must not be negative, and min_chars must be more than twice as large."
        )
    lines = settle(
        texts.select(
            *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(r"\S"))
        .selectExpr("*", "char_length(line) AS size")
        .selectExpr(
            "struct(doc_id, text_key, line_no) AS place",
            "unhex(md5(line)) AS line_key",
            f"if(size < {min_chars}, array(), array({', '.join(_blocking_keys_sql(max_edits))})) AS parts",
        ),
        "lines",
    )
    distinct_lines = settle(
        lines.groupBy("line_key").agg(
            expr("min(place) AS first"),
            expr("count(*) AS copies"),
            expr("any_value(parts) AS parts"),
        ),
        "distinct-lines",
    )
    fuzzy_matches = _find_earliest_neighbours(
        _find_candidate_lines(texts, distinct_lines), max_edits
    )
    exact_matches = distinct_lines.filter("copies > 1").selectExpr(
        "line_key", "first AS earlier", "0 AS edits"
    )
    earliest_matches = (
        fuzzy_matches.unionByName(exact_matches)
        .groupBy("line_key")
        .agg(expr("min(struct(earlier, edits)) AS match"))
    )
    duplicate_keys = settle(
        earliest_matches.select("line_key", "match.*"), "repeated-lines"
    )
    matched_lines = lookup(
        lines.selectExpr("line_key", "place"),
        duplicate_keys,
        "line_key",
        spread_by="place",
        how="inner",
    )
    return matched_lines.filter("place != earlier").drop("line_key").distinct()


def _blocking_keys_sql(max_edits: int) -> Iterator[str]:
    """Yield SQL expressions for blocking keys. Any two lines within ``max_edits`` share at least one key.

    The shorter line is split into equal segments. The longer line is hashed at every offset a segment could shift to.
    """
    n_segments = max_edits + 1
    for length_diff in range(n_segments):
        for segment in range(n_segments):
            start, end = (
                f"int((size - {length_diff}L) * {n} div {n_segments})"
                for n in (segment, segment + 1)
            )
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                yield f"xxhash64(size - {length_diff}, {segment}, substring(line, {start} + {shift + 1}, {end} - {start}))"


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` that shares a blocking key with another, with a ``rank`` ordered by ``place``."""
    blocking_keys = distinct_lines.selectExpr(
        "first", "explode(array_distinct(parts)) AS part"
    )
    shared_keys = settle(
        blocking_keys.groupBy("part").count().filter("count > 1").select("part"),
        "shared-parts",
    )
    candidate_positions = (
        lookup(blocking_keys, shared_keys, "part", spread_by="first", how="left_semi")
        .select("first.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("line_no").alias("line_nos"))
    )
    joined, positions_col = join_as_struct(
        texts, settle(candidate_positions, "suspect-places"), "inner"
    )
    lines = (
        joined.select(
            *DOCUMENT_KEY,
            f"{positions_col}.line_nos",
            split("text", "\n").alias("lines"),
        )
        .selectExpr("*", "explode(line_nos) AS line_no")
        .selectExpr(
            "struct(doc_id, text_key, line_no) AS place", "lines[line_no] AS line"
        )
        .distinct()
    )
    return settle(
        lines.orderBy("place").withColumn("rank", monotonically_increasing_id()),
        "suspect-lines",
    )


def _find_earliest_neighbours(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return verified ``earlier`` matches and their ``edits`` per ``line_key``, always including the earliest."""
    emit_variants = partial(
        _emit_variants, max_edits=max_edits, schema=arrow_schema(_VARIANTS_SCHEMA)
    )
    variants = settle(
        candidates.select("rank", "line").mapInArrow(emit_variants, _VARIANTS_SCHEMA),
        "variants",
    )
    shared_variants = (
        variants.groupBy("variant")
        .agg(expr("min(rank) < max(rank) AS met"))
        .filter("met")
        .select("variant")
    )
    joined = settle(
        lookup(
            variants,
            settle(shared_variants, "met-variants"),
            "variant",
            spread_by="rank",
            how="left_semi",
        ),
        "met",
    )
    cell_leaders = (
        joined.groupBy("variant", "cell")
        .agg(expr("min(rank) AS leader"))
        .groupBy("variant")
        .agg(collect_set("leader").alias("leaders"))
    )
    candidate_pairs = settle(
        lookup(
            joined.drop("cell").distinct(),
            cell_leaders,
            "variant",
            spread_by="rank",
            how="inner",
            skew_of=joined,
        )
        .selectExpr(
            "rank", "explode(filter(leaders, leader -> leader < rank)) AS leader"
        )
        .distinct(),
        "line-pairs",
    )
    earlier_lines = candidates.selectExpr(
        "rank AS leader", "place AS earlier", "line AS earlier_line"
    )
    distance_udf = udf(
        lambda text, other: edit_distance(text, other, max_edits), "int", useArrow=True
    )
    return (
        lookup(candidate_pairs, earlier_lines, "leader", spread_by="rank", how="inner")
        .join(candidates, "rank")
        .select(
            expr("unhex(md5(line)) AS line_key"),
            "earlier",
            distance_udf("line", "earlier_line").alias("edits"),
        )
        .filter(col("edits") <= max_edits)
    )


def edit_distance(text: str, other: str, limit: int) -> int:
    """Return the edit distance if it is at most ``limit``, else a value above ``limit``. Linear in string length."""
    prefix_len = len(commonprefix([text, other]))
    text = text[prefix_len:]
    other = other[prefix_len:]
    if not (text and other and limit):
        return max(len(text), len(other))
    suffix_pairs = [(text[1:], other[1:]), (text[1:], other), (text, other[1:])]
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(batch["line"], _VARIANT_BLOCK_BYTES):
            ranks = batch["rank"][block].to_numpy()
            for line_idx, variant, cell in _hash_deletion_variants(
                batch["line"][block], max_edits
            ):
                yield record_batch(
                    schema,
                    rank=ranks[line_idx],
                    variant=variant.view(np.int64),
                    cell=cell.view(np.int64),
                )


def _hash_deletion_variants(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield parallel arrays of line indices, deletion variant hashes, and hashes of the deleted positions.

    Uses a polynomial hash with prefix sums, so each variant takes constant time: characters that follow ``d``
    deletions keep their terms, divided by the ``d``-th power of the base.
    """
    code_points = np.frombuffer(
        "".join(lines.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    offsets = sizes_to_offsets(pc.utf8_length(lines).to_numpy())
    char_positions = np.arange(len(code_points)) - offsets[parent_indices(offsets)]
    powers = np.cumprod(np.full(np.diff(offsets).max(), _HASH_BASE, np.uint64))
    prefix_sums = np.cumulative_sum(
        mix64(code_points + np.uint64(1)) * powers[char_positions], include_initial=True
    )

    def generate_variants(
        line_idx: np.ndarray,
        start: np.ndarray,
        prefix_hash: np.ndarray,
        cell: np.ndarray,
        n_deleted: int,
    ) -> Iterator:
        """Yield variants whose prefix before ``start`` hashes to ``prefix_hash``, then recurse on later deletions."""
        inverse_power = np.uint64(pow(_HASH_BASE, -n_deleted, 2**64))
        end = offsets[line_idx + 1]
        yield line_idx, prefix_hash + (
            prefix_sums[end] - prefix_sums[start]
        ) * inverse_power, cell
        child_offsets = sizes_to_offsets(end - start) if n_deleted < max_edits else [0]
        for block_start in range(0, child_offsets[-1], _VARIANT_BLOCK_BYTES):
            child_idx = np.arange(
                block_start, min(block_start + _VARIANT_BLOCK_BYTES, child_offsets[-1])
            )
            parent_idx = np.searchsorted(child_offsets, child_idx, "right") - 1
            delete_idx = start[parent_idx] + child_idx - child_offsets[parent_idx]
            next_prefix_hash = (
                prefix_hash[parent_idx]
                + (prefix_sums[delete_idx] - prefix_sums[start[parent_idx]])
                * inverse_power
            )
            next_cell = mix64(cell[parent_idx]) + (
                char_positions[delete_idx] + 1
            ).astype(np.uint64)
            yield from generate_variants(
                line_idx[parent_idx],
                delete_idx + 1,
                next_prefix_hash,
                next_cell,
                n_deleted + 1,
            )

    zeros = np.zeros(len(lines), np.uint64)
    return generate_variants(np.arange(len(lines)), offsets[:-1], zeros, zeros, 0)
