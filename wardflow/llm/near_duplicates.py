"""Near-duplicate detection using SetSketch locality-sensitive hashing (LSH), verified on full shingle sets.

1. Sketch each text once. Link documents with identical shingle sets directly and keep one representative.
2. Split the registers into bands. Documents that share a band are bucketed under its lowest id, the ``leader``.
3. Compare bucket members within tasks, first by the likelihood estimate and then by exact Jaccard similarity. A task
   returns only edges that merge two components, so at most one per document. Pairs are never materialized.
4. Split buckets that are too large for one task into tiles. After matching within tiles, nearly all of a bucket of
   duplicates is in one component, and only the remaining documents are compared with the whole bucket.

The cost of a large bucket of near duplicates is therefore linear in its size, and no pair in any band is missed.
Only unmatched documents cost more: each is estimated against its whole bucket, across as many tasks as needed.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct, xxhash64

from wardflow.llm.arrays import (
    as_bytes,
    sizes_to_offsets,
    is_first_occurrence,
    factorize_rows,
    parent_indices,
    reduce_per_list,
    concat_ranges,
    rows_as_binaries,
    mix64,
)
from wardflow.llm.frames import (
    DOCUMENT_KEY,
    join_as_struct,
    settle,
    materialize_and_count,
    materialize_for_join,
    make_text_udf,
    select_keyed_texts,
)
from wardflow.llm.set_sketch import (
    REGISTER_TYPE,
    REGISTERS,
    estimate_jaccard,
    similarity_cutoff,
    registers_per_band,
    sketch,
)
from wardflow.llm.words import TokenizedTexts, split_words, hash_ngrams, build_ngrams
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import lookup

SHINGLE_SIZE = 5
THRESHOLD = 0.8

# Approximate number of documents per tile; fewer if they are longer than _TYPICAL_BYTES.
TILE_SIZE = 512
_TYPICAL_BYTES = 8192


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id``, and whether it is ``kept`` after deduplication.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's shingles are its distinct n-grams of
    ``width`` words, or a single shingle if it has fewer words. Two documents are linked if their Jaccard similarity
    is at least ``threshold``, and each connected component is identified by its lowest id.

    Null or blank texts have no shingles and never match. Rows with a null id never match either; they are kept
    with a null component. Rows that share an id share a component, and each produces an output row.
    """
    return _assign_components(documents, width, threshold, tile_size).drop("text_key")


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_SIZE, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicate_groups`, unchanged, deduplicated on id and text."""
    decisions = (
        _assign_components(documents, width, threshold, TILE_SIZE)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicates = materialize_for_join(
        decisions.filter("NOT kept OR count > 1").drop("count"), "surplus-documents"
    )
    unique_documents = join_as_struct(documents, duplicates, "left_anti")[0]
    if duplicates.filter("kept").isEmpty():
        return unique_documents
    return unique_documents.union(
        join_as_struct(documents, duplicates.filter("kept"), "left_semi")[
            0
        ].dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    documents: DataFrame, width: int, threshold: float, tile_size: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be at least 1, and the threshold above 0 and at most 1."
        )
    texts = select_keyed_texts(documents)
    signature_udf = make_text_udf(
        partial(_compute_signatures, width=width),
        "n_shingles bigint, set_key binary, registers binary",
    )
    sketches = settle(
        texts.select(*DOCUMENT_KEY, signature_udf("text").alias("s")).select(
            *DOCUMENT_KEY, "s.*"
        ),
        "sketches",
    )

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representative = F.min(struct(*DOCUMENT_KEY, "n_shingles", "registers")).alias(
        "first"
    )
    distinct_sets = (
        valid_sketches.groupBy("set_key")
        .agg(representative, expr("count(*) AS copies"))
        .select("set_key", "copies", "first.*")
    )
    distinct_sets = settle(distinct_sets, "distinct-sets")
    duplicate_sets = distinct_sets.filter("copies > 1").selectExpr(
        "set_key", "doc_id AS b"
    )
    exact_edges = lookup(
        valid_sketches.selectExpr("set_key", "doc_id AS a"),
        duplicate_sets,
        "set_key",
        spread_by="a",
        how="inner",
    )

    matcher = _TiledMatcher(
        _followers(texts, distinct_sets, registers_per_band(threshold)),
        width,
        threshold,
        tile_size,
    )
    components = connected_components(
        settle(matcher.links_inside(), "links").union(exact_edges.select("a", "b"))
    )
    if matcher.has_crowds:
        components = settle(components.drop("size"), "early-components")
        extra_edges, n_extra_edges = materialize_and_count(
            matcher.links_of_outsiders(components), "further-links"
        )
        if n_extra_edges:
            components = connected_components(extra_edges.union(components))
    return (
        sketches.join(components, col("doc_id") == col("node"), "left")
        .selectExpr(
            *DOCUMENT_KEY, "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def _followers(
    texts: DataFrame, distinct_sets: DataFrame, band_width: int
) -> DataFrame:
    """Return one row per bucket ``leader`` and candidate that shares a band with it, fetching only candidate texts."""
    band_bytes = band_width * REGISTER_TYPE.itemsize
    band_keys = (
        f"xxhash64({i}, substring(registers, {i * band_bytes + 1}, {band_bytes}))"
        for i in range(REGISTERS // band_width)
    )
    keyed_sets = distinct_sets.withColumn("set_no", xxhash64(*DOCUMENT_KEY))
    bands = keyed_sets.selectExpr(
        "doc_id", "set_no", f"explode(array({', '.join(band_keys)})) AS band"
    )
    shared_bands = (
        bands.groupBy("band")
        .agg(expr("min(doc_id) AS leader"), expr("count(*) AS size"))
        .filter("size > 1")
    )
    memberships = lookup(
        bands,
        settle(shared_bands.drop("size"), "shared-bands"),
        "band",
        spread_by="doc_id",
        how="inner",
    )
    leaders = memberships.groupBy("doc_id", "set_no").agg(
        collect_set("leader").alias("leaders")
    )
    candidates = keyed_sets.join(leaders, ["doc_id", "set_no"]).select(
        *DOCUMENT_KEY, "n_shingles", "registers", "leaders"
    )
    candidates = settle(candidates, "candidates")
    candidate_texts, _ = join_as_struct(
        texts,
        materialize_for_join(candidates.select(DOCUMENT_KEY), "candidate-ids"),
        "left_semi",
    )
    joined = (
        candidate_texts.dropDuplicates(DOCUMENT_KEY)
        .join(candidates, DOCUMENT_KEY)
        .selectExpr("*", "octet_length(text) AS n_bytes")
    )
    return settle(joined, "candidate-texts").selectExpr(
        "* EXCEPT (text_key, leaders)", "explode(leaders) AS leader"
    )


class _TiledMatcher:
    """Partitions each LSH bucket into tiles of bounded size and finds the near-duplicate edges in them."""

    def __init__(
        self, candidates: DataFrame, width: int, threshold: float, tile_size: int
    ):
        self._width, self._threshold = width, threshold
        self._capacity = tile_size * _TYPICAL_BYTES
        load_sql = f"least(greatest(n_bytes, {_TYPICAL_BYTES}), {self._capacity})"
        self._followers = candidates.selectExpr("*", f"{load_sql} AS load")
        tile_counts = self._followers.groupBy("leader").agg(
            expr(f"ceil(sum(load) / {self._capacity}) AS tiles")
        )
        self._crowds, n_oversized = materialize_and_count(
            tile_counts.filter("tiles > 1"), "crowds"
        )
        self.has_crowds = n_oversized > 0

    def links_inside(self) -> DataFrame:
        """Find edges within each tile. The leader is replicated to every tile of its bucket to connect them."""
        tiles_sql = "if(doc_id = leader, sequence(0L, tiles - 1), array(pmod(xxhash64(leader, doc_id), tiles)))"
        with_tile_counts = lookup(
            self._followers, self._crowds, "leader", spread_by="doc_id"
        ).fillna({"tiles": 1})
        return self._compare(
            with_tile_counts.selectExpr(
                "*", "doc_id AS label", "true AS asks", f"explode({tiles_sql}) AS tile"
            )
        )

    def links_of_outsiders(self, components: DataFrame) -> DataFrame:
        """Compare documents outside an oversized bucket's largest component with the whole bucket, on a tile grid."""
        oversized_buckets = lookup(
            self._followers, self._crowds, "leader", spread_by="doc_id", how="inner"
        )
        labelled = oversized_buckets.join(
            components, col("doc_id") == col("node"), "left"
        ).selectExpr(*oversized_buckets.columns, "coalesce(component, doc_id) AS label")
        grids = (
            labelled.groupBy("leader", "label")
            .agg(expr("sum(load) AS load"))
            .groupBy("leader")
            .agg(
                expr("max_by(label, struct(load, label)) AS core"),
                expr(
                    f"ceil((sum(load) - max(load)) / {self._capacity}) AS outer_tiles"
                ),
            )
            .filter("outer_tiles > 0")
        )
        with_grid = lookup(
            labelled,
            settle(grids, "crowd-grids"),
            "leader",
            spread_by="doc_id",
            how="inner",
            skew_of=self._followers,
        )
        column_tiles_sql = "transform(sequence(0L, outer_tiles - 1), row -> (row * tiles + pmod(draw, tiles), false))"
        row_tiles_sql = "transform(sequence(0L, tiles - 1), column -> (pmod(draw, outer_tiles) * tiles + column, true))"
        return self._compare(
            with_grid.selectExpr("*", "xxhash64(doc_id) AS draw").selectExpr(
                "*",
                f"inline(if(label = core, {column_tiles_sql}, concat({column_tiles_sql}, {row_tiles_sql}))) AS (tile, asks)",
            )
        )

    def _compare(self, tiled_candidates: DataFrame) -> DataFrame:
        width, threshold = self._width, self._threshold
        return (
            tiled_candidates.select(
                "leader", "tile", "asks", "label", "n_shingles", "registers", "text"
            )
            .groupBy("leader", "tile")
            .applyInArrow(
                lambda tile: _find_spanning_edges(tile, width, threshold),
                "a bigint, b bigint",
            )
        )


def _lower_case_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(*as_bytes(pc.ascii_lower(texts)))


def _compute_signatures(
    texts: pa.Array, width: int
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the exact cardinality, 128-bit hash key and sketch of each text's shingle set."""
    words = _lower_case_words(texts)
    ngram_columns, offsets = build_ngrams(words, width)
    distinct_mask = is_first_occurrence(
        factorize_rows(parent_indices(offsets), *ngram_columns)
    )
    offsets = sizes_to_offsets(distinct_mask)[offsets]
    hashes = hash_ngrams(words, [codes[distinct_mask] for codes in ngram_columns])
    set_keys = np.stack(
        [reduce_per_list(np.add, terms, offsets) for terms in (hashes, mix64(hashes))],
        axis=1,
    )
    return {
        "n_shingles": np.diff(offsets),
        "set_key": rows_as_binaries(set_keys),
        "registers": rows_as_binaries(sketch(hashes, offsets)),
    }


def _find_spanning_edges(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Compare each query row (``asks``) with the other rows, returning the label pairs that merge two components."""
    ngram_columns, offsets = build_ngrams(
        _lower_case_words(tile["text"].combine_chunks()), width
    )
    shingles = factorize_rows(*ngram_columns)
    shingles = shingles[
        is_first_occurrence(factorize_rows(parent_indices(offsets), shingles))
    ]
    sizes = tile["n_shingles"].to_numpy()
    starts = sizes_to_offsets(sizes)
    registers = np.frombuffer(
        b"".join(tile["registers"].to_numpy()), REGISTER_TYPE
    ).reshape(-1, REGISTERS)

    min_jaccard = Fraction(threshold).limit_denominator()
    min_estimate = similarity_cutoff(threshold)
    labels = tile["label"].to_numpy().copy()
    is_pending = np.ones(len(tile), bool)
    in_query = np.zeros(len(shingles), bool)
    edges = []
    for row in np.flatnonzero(tile["asks"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        if len(candidates):
            estimates = estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= min_estimate]
        if len(candidates):
            query_shingles = shingles[starts[row] : starts[row + 1]]
            in_query[query_shingles] = True
            overlap = reduce_per_list(
                np.add,
                in_query[
                    shingles[concat_ranges(starts[candidates], sizes[candidates])]
                ],
                sizes_to_offsets(sizes[candidates]),
            )
            in_query[query_shingles] = False
            is_match = min_jaccard.denominator * overlap >= min_jaccard.numerator * (
                sizes[row] + sizes[candidates] - overlap
            )
            matched_labels = np.unique(labels[candidates[is_match]])
            edges += [(labels[row], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
