"""Detect and remove benchmark contamination in training documents. No Python runs on the executors.

Texts are tokenised into words: A to Z are lowercased, and every non-alphanumeric ASCII character is a
separator. A *window* is an n-gram of ``width`` words from a benchmark item, or the whole item if it is shorter.
A document word is *contaminated* (a *hit*) if it falls within a match of any window.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    when,
)

from wardflow.llm.frames import (
    DOCUMENT_KEY,
    join_as_struct,
    explode_by_row_count,
    settle,
    materialize_and_count,
    materialize_for_join,
    select_keyed_texts,
    unique_column_name,
)
from wardflow.operators.frames import union_all
from wardflow.operators.joins import lookup

NGRAM_SIZE = 10

# Approximate limit on window hashes per broadcast. Larger benchmarks are sharded, with one scan per shard.
MAX_BROADCAST_WINDOWS = 8_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return each document's ``n_words``, ``n_hit``, contaminated ``spans`` and sorted matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Spans are 0-based word ranges ``[start, end)``.
    Null and empty texts have no words in either input. Items with a null id still match, but are omitted from
    ``item_ids``. Duplicate items count once, and duplicate documents each get an output row.
    """
    scanned, hits = _scan(documents, benchmark, width, max_broadcast)
    doc_sizes = (
        scanned.filter("opens_row")
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(expr("count(*) AS n_rows"))
    )
    join_condition = expr(
        "sizes.doc_id <=> hits.doc_id AND sizes.text_key = hits.text_key"
    )
    return explode_by_row_count(
        doc_sizes.alias("sizes")
        .join(hits.alias("hits"), join_condition, "left")
        .selectExpr(
            "sizes.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            "n_rows",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Return uncontaminated documents unchanged. See :func:`find_contamination` for null and duplicate handling."""
    _, hits = _scan(documents, benchmark, width, MAX_BROADCAST_WINDOWS)
    return join_as_struct(
        documents,
        materialize_for_join(hits.select(*DOCUMENT_KEY), "contaminated"),
        "left_anti",
    )[0]


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, preserving all rows and other text."""
    _, hits = _scan(documents, benchmark, width, MAX_BROADCAST_WINDOWS)
    joined, hit_col = join_as_struct(
        documents, settle(hits.select(*DOCUMENT_KEY, "spans"), "contaminated")
    )
    tokens_col = unique_column_name(joined, "pieces")
    # Token 0 holds the text before the first word; token n + 1 is word n with its trailing separators.
    tokens = regexp_extract_all(
        when(col(hit_col).isNotNull(), concat(lit("0 "), "text")),
        lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"),
        0,
    )
    clean_parts_sql = f"""zip_with(
        array_prepend({hit_col}.spans.end, -1), array_append({hit_col}.spans.start, size({tokens_col}) - 1),
        (start, end) -> array_join(slice({tokens_col}, start + 2, end - start), ''))"""
    clean_text = expr(
        f"if({hit_col} IS NULL, text, substring(array_join({clean_parts_sql}, ''), 3))"
    )
    return (
        joined.withColumn(tokens_col, tokens)
        .withColumn("text", clean_text)
        .drop(hit_col, tokens_col)
    )


def _words() -> Column:
    return regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase),
        lit(f"[^{_SEPARATORS}]+"),
        0,
    )


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct benchmark ``window`` as text, with its ``length`` in words, ``hash`` and ``item_ids``."""
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {width} + 1, 1))) AS start",
        )
        .selectExpr("item_id", f"slice(words, start, {width}) AS words")
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .selectExpr(
            "array_join(words, ' ') AS window",
            "size(words) AS length",
            "xxhash64(words) AS hash",
            "item_ids",
        )
    )


def _scan(
    documents: DataFrame, benchmark: DataFrame, width: int, max_broadcast: int
) -> tuple[DataFrame, DataFrame]:
    """Return the probe output (marker rows and candidate windows) and the verified hits per contaminated document."""
    if width < 1:
        raise ValueError("A window needs at least one word.")
    ngrams, ngram_count = materialize_and_count(
        _item_windows(benchmark, width), "benchmark-windows"
    )
    lengths = sorted(
        row.length for row in ngrams.select("length").distinct().collect()
    ) or [width]
    hashes = ngrams.selectExpr("hash AS known_hash").distinct()
    n_shards = ngram_count // max_broadcast + 1
    scanned = union_all(
        settle(
            _probe(
                documents,
                hashes.filter(pmod("known_hash", n_shards) == i),
                lengths,
                i == 0,
            ),
            "benchmark-scan",
        )
        for i in range(n_shards)
    )
    candidates = scanned.filter("window IS NOT NULL").select(
        *DOCUMENT_KEY, "start", "window"
    )
    positions = candidates.groupBy(*DOCUMENT_KEY, "window").agg(
        collect_set("start").alias("starts")
    )
    return scanned, _aggregate_hit_spans(
        lookup(
            positions,
            ngrams,
            "window",
            spread_by="doc_id",
            how="inner",
            skew_of=candidates,
        )
    )


def _probe(
    documents: DataFrame,
    benchmark_hashes: DataFrame,
    lengths: list[int],
    emit_markers: bool,
) -> DataFrame:
    """Return windows matching ``benchmark_hashes``. ``emit_markers`` adds an ``opens_row`` marker row per document.

    Windows are hashed and probed in the codegen stage that reads the text, so the task outputs only these rows.
    """
    window_sql = "slice(words, start + 1, length)"
    return (
        select_keyed_texts(documents)
        .select(*DOCUMENT_KEY, coalesce(_words(), array()).alias("words"))
        .selectExpr("*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS start")
        .withColumn("length", explode(lit(lengths)))
        .selectExpr(
            "*", f"{emit_markers} AND start = 0 AND length = {lengths[0]} AS opens_row"
        )
        .join(
            broadcast(benchmark_hashes),
            expr(f"xxhash64({window_sql}) = known_hash"),
            "left",
        )
        .filter("opens_row OR known_hash IS NOT NULL")
        .selectExpr(
            *DOCUMENT_KEY,
            "opens_row",
            "bigint(size(words)) AS n_words",
            "start",
            f"if(known_hash IS NULL, NULL, array_join({window_sql}, ' ')) AS window",
        )
    )


def _aggregate_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matched windows into maximal spans of contaminated words."""
    hit_positions_sql = (
        "flatten(transform(starts, start -> sequence(start, start + length - 1)))"
    )
    spans_sql = """zip_with(
        filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1),
        filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1))"""
    return (
        matches.groupBy(*DOCUMENT_KEY)
        .agg(
            expr(
                f"sort_array(array_distinct(flatten(collect_list({hit_positions_sql})))) AS hit"
            ),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "bigint(size(hit)) AS n_hit",
            f"{spans_sql} AS spans",
            "item_ids",
        )
    )
