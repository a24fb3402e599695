"""Exact substring deduplication: remove every repeated passage from a corpus using sharded suffix arrays.

A *window* is ``length`` consecutive bytes of one text. The goal is to find all duplicate windows.

1. Compute the anchors of all windows in one pass. A window whose anchor occurs once in the corpus is unique, so
   the text around it need not be sorted. The remaining byte ranges are extracted as candidate *pieces*.
2. Partition the pieces into shards, co-locating similar pieces and salting frequent ones to avoid skew. Each
   shard builds a suffix array and a longest common prefix (LCP) array to find its local duplicate windows.
3. For anchors that also occur in other shards, emit each shard's distinct windows as runs in suffix order. Merge
   the runs of each anchor by binary search to find duplicates across shards. The windows of a frequent anchor
   are hash-partitioned across several merges.

Hashes are used only to route data. Equality is always verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from wardflow.llm.anchors import (
    MAX_SEGMENT_LENGTH,
    MAX_WINDOW_LENGTH,
    find_segments,
    substring_hashes,
)
from wardflow.llm.arrays import (
    as_binaries,
    as_bytes,
    split_into_blocks,
    sizes_to_offsets,
    is_run_start,
    factorize_rows,
    parent_indices,
    concat_ranges,
    record_batch,
    rows_as_binaries,
    runs,
)
from wardflow.llm.frames import (
    DOCUMENT_KEY,
    arrow_schema,
    join_as_struct,
    settle,
    select_keyed_texts,
)
from wardflow.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from wardflow.operators.joins import lookup

WINDOW_LENGTH = 200
SHARD_BYTES = 2**19
WINDOWS_PER_MERGE = 200_000

# On average, one in this many anchors starts a new piece. Boundaries are content-defined, so duplicates split alike.
_SEGMENTS_PER_PIECE = 32

_SEGMENTS_SCHEMA = (
    "doc_id bigint, text_key bigint, start int, windows int, anchor bigint, uses int"
)
_SPANS_SCHEMA = "doc_id bigint, text_key bigint, start int, end int"
# A shard emits spans and runs. A run stores windows as 16-bit offsets (``places``) into the ``excerpt`` at ``start``.
_SEARCH_RESULTS_SCHEMA = (
    f"{_SPANS_SCHEMA}, anchor bigint, part bigint, excerpt binary, places binary"
)


def find_repeated_passages(
    documents: DataFrame,
    length: int = WINDOW_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    windows_per_merge: int = WINDOWS_PER_MERGE,
) -> DataFrame:
    """Return each document's ``n_bytes``, removed ``spans``, their total size ``n_removed``, and ``kept`` bytes.

    Texts are processed as UTF-8. A byte is removed if it lies in a ``length``-byte window that also occurs at
    another position in any text, including its own, even if the two overlap. All occurrences are removed, so a
    duplicate row of at least ``length`` bytes loses all its text. Spans are maximal byte ranges ``[start, end)``.
    Null and empty texts have zero bytes. ``shard_bytes`` and ``windows_per_merge`` control task size and do not
    affect the result.
    """
    joined, spans_col = join_as_struct(
        select_keyed_texts(documents),
        _find_repeated_spans(documents, length, shard_bytes, windows_per_merge),
    )
    with_spans = joined.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        f"coalesce({spans_col}.spans, array()) AS spans",
    )
    return with_spans.selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "spans",
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        f"binary(array_join({_text_outside_spans_sql('spans')}, '')) AS kept",
    )


def remove_repeated_passages(
    documents: DataFrame, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Return all documents with the spans from :func:`find_repeated_passages` removed from ``text``.

    Spans are expanded to character boundaries so the text remains valid UTF-8. Null texts stay null.
    """
    joined, spans_col = join_as_struct(
        documents,
        _find_repeated_spans(documents, length, SHARD_BYTES, WINDOWS_PER_MERGE),
    )
    aligned_span_sql = f"struct({_char_boundary_sql('span.start', -1)} AS start, {_char_boundary_sql('span.end', 1)} AS end)"
    return (
        joined.withColumn(
            spans_col,
            expr(
                _inline_bytes_sql(
                    f"transform({spans_col}.spans, span -> {aligned_span_sql})"
                )
            ),
        )
        .withColumn(
            "text",
            expr(
                f"if({spans_col} IS NULL, text, array_join({_text_outside_spans_sql(spans_col)}, ''))"
            ),
        )
        .drop(spans_col)
    )


def _char_boundary_sql(offset: str, step: int) -> str:
    """Build SQL for the first UTF-8 character boundary in ``bytes``, scanning from ``offset`` in direction ``step``."""
    byte_sql = "substring(bytes, edge + 1, 1)"
    is_continuation = f"edge > 0 AND {byte_sql} >= X'80' AND {byte_sql} <= X'BF'"
    return f"aggregate(array_repeat({step}, 3), {offset}, (edge, step) -> if({is_continuation}, edge + step, edge))"


def _text_outside_spans_sql(spans_col: str) -> str:
    """Build SQL for the substrings of ``text`` not covered by the spans in ``spans_col``."""
    return _inline_bytes_sql(
        f"""zip_with(array_prepend({spans_col}.end, 0), array_append({spans_col}.start, octet_length(text)),
                     (start, end) -> string(substring(bytes, start + 1, end - start)))"""
    )


def _inline_bytes_sql(sql: str) -> str:
    """Bind ``bytes`` to the bytes of ``text`` within ``sql``. A binary column would be copied in full on every use."""
    return f"transform(array(binary(text)), bytes -> {sql})[0]"


def _find_repeated_spans(
    documents: DataFrame, length: int, shard_bytes: int, windows_per_merge: int
) -> DataFrame:
    """Return the maximal ``spans`` to remove from each document, omitting documents that have none."""
    if (
        not 16 <= length <= MAX_WINDOW_LENGTH // 2
        or not 0 < shard_bytes <= 2 * SHARD_BYTES
    ):
        raise ValueError(
            f"Windows hold 16 to {MAX_WINDOW_LENGTH // 2} bytes, and shards at most {2 * SHARD_BYTES}."
        )
    search = partial(
        _search_shards,
        length=length,
        shard_bytes=shard_bytes,
        windows_per_merge=windows_per_merge,
        schema=arrow_schema(_SEARCH_RESULTS_SCHEMA),
    )
    pieces = _pieces(select_keyed_texts(documents), length, shard_bytes)
    search_results = settle(
        pieces.repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(search, _SEARCH_RESULTS_SCHEMA),
        "findings",
    )

    # Runs with a null start are only matched against. Many shards may emit the same one, so deduplicate them.
    sorted_runs = search_results.filter("excerpt IS NOT NULL")
    cross_shard_spans = (
        sorted_runs.filter("start IS NOT NULL")
        .union(sorted_runs.filter("start IS NULL").distinct())
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(
            partial(
                _merge_across_shards, length=length, schema=arrow_schema(_SPANS_SCHEMA)
            ),
            _SPANS_SCHEMA,
        )
    )
    local_spans = search_results.filter("excerpt IS NULL").select(
        cross_shard_spans.columns
    )
    return settle(_merge_spans(local_spans.union(cross_shard_spans)), "spans")


def _pieces(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Extract pieces of ``content`` with repeated anchors, along with their ``segments`` and partition key ``home``."""
    emit_segments = partial(
        _emit_segments, length=length, schema=arrow_schema(_SEGMENTS_SCHEMA)
    )
    segments = settle(texts.mapInArrow(emit_segments, _SEGMENTS_SCHEMA), "segments")
    anchor_counts = segments.groupBy("anchor").agg(
        expr("sum(uses) AS all_uses"), expr("sum(windows) AS all_windows")
    )
    shared_anchors = settle(anchor_counts.filter("all_uses > 1"), "shared-anchors")
    candidate_segments = (
        lookup(
            segments.drop("uses"),
            shared_anchors,
            "anchor",
            spread_by="doc_id",
            how="inner",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr(
                "sort_array(collect_set(struct(start, windows, anchor, all_uses, all_windows))) AS s"
            )
        )
    )
    joined, segments_col = join_as_struct(
        texts, settle(candidate_segments, "doubtful-segments"), "inner"
    )

    is_piece_start = f"""i = 0 OR s[i].start != s[i - 1].start + s[i - 1].windows
        OR pmod(s[i].anchor, {_SEGMENTS_PER_PIECE}) = 0
        OR s[i].start div {MAX_SEGMENT_LENGTH} != s[i - 1].start div {MAX_SEGMENT_LENGTH}"""
    segment_groups_sql = "transform(cuts, (cut, i) -> slice(s, cut + 1, coalesce(get(cuts, i + 1), size(s)) - cut))"
    size_sql = (
        f"aggregate(segments.windows, {length - 1}, (sum, windows) -> sum + windows)"
    )
    content_sql = f"substring(bytes, segments[0].start + 1, {size_sql}) AS content"
    pieces_sql = _inline_bytes_sql(
        f"transform({segment_groups_sql}, segments -> struct(segments, {content_sql}))"
    )
    num_shards_sql = f"ceil(lowest.all_uses * length(content) / {shard_bytes})"
    return (
        joined.selectExpr(*DOCUMENT_KEY, "text", f"{segments_col}.s")
        .selectExpr(
            "*", f"filter(sequence(0, size(s) - 1), i -> {is_piece_start}) AS cuts"
        )
        .selectExpr(*DOCUMENT_KEY, f"inline({pieces_sql})")
        .selectExpr(
            "*",
            "segments[0].start AS start",
            "array_min(transform(segments, one -> struct(one.anchor, one.all_uses))) AS lowest",
        )
        .selectExpr(
            "* EXCEPT (lowest)",
            f"xxhash64(lowest.anchor, pmod(xxhash64(doc_id, start), {num_shards_sql})) AS home",
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > max_previous_end)
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy(*DOCUMENT_KEY)
        .agg(expr("sort_array(collect_list(span)) AS spans"))
    )


def _emit_segments(
    batches: Iterator[pa.RecordBatch], length: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(batch["text"]):
            segments = find_segments(*as_bytes(batch["text"][block]), length)
            key_columns = {
                name: batch[name][block].take(segments.text) for name in DOCUMENT_KEY
            }
            yield record_batch(schema, **key_columns, **segments._asdict())


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    length: int,
    shard_bytes: int,
    windows_per_merge: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(batch["content"], shard_bytes):
            shard = _Shard(batch[block], length)
            yield record_batch(schema, **shard.repeated_spans())
            yield record_batch(schema, **shard.runs_for_other_shards(windows_per_merge))


class _Shard:
    """Concatenated pieces, with their suffix ranks and groups of identical windows."""

    def __init__(self, pieces: pa.RecordBatch, length: int):
        self._pieces, self._length = pieces, length
        # Append each piece's index as a unique separator, so matches cannot span pieces and slow down the sort.
        separators = rows_as_binaries(np.arange(len(pieces), dtype="<u4")[:, None])
        self._data, self._bounds = as_bytes(pieces["content"], separators)
        self._shifts = pieces["start"].to_numpy() - self._bounds[:-1]

        segments = pc.list_flatten(pieces["segments"])
        self._segments = {
            field.name: values.to_numpy()
            for field, values in zip(segments.type, segments.flatten())
        }
        piece_ids = parent_indices(
            sizes_to_offsets(pc.list_value_length(pieces["segments"]).to_numpy())
        )
        self._segment_starts = self._segments["start"] - self._shifts[piece_ids]

        order, self._ranks = suffix_array(self._data)
        self._kinds = np.cumsum(
            lcp_array(self._data, order, self._ranks, length) < length
        )[self._ranks]
        windows = concat_ranges(self._segment_starts, self._segments["windows"])
        group_ids = self._kinds[windows]
        self._repeated = np.zeros(len(self._data), bool)
        self._repeated[windows] = np.bincount(group_ids)[group_ids] > 1

    def repeated_spans(self) -> dict:
        """Return the byte spans covered by windows that occur more than once in this shard."""
        starts, ends = runs(self._repeated)
        locations = self._locate(starts, np.ones(len(starts), bool))
        return {
            **locations,
            "end": locations["start"].to_numpy() + ends - starts + self._length - 1,
        }

    def runs_for_other_shards(self, windows_per_merge: int) -> dict:
        """Return the distinct windows of anchors shared with other shards, as one sorted run per segment and part."""
        anchors, window_counts, total_windows = (
            self._segments[name] for name in ("anchor", "windows", "all_windows")
        )
        anchor_codes = factorize_rows(anchors)
        shared_segments = np.flatnonzero(
            np.bincount(anchor_codes, window_counts)[anchor_codes] < total_windows
        )
        windows = concat_ranges(
            self._segment_starts[shared_segments], window_counts[shared_segments]
        )
        segment_ids = np.repeat(shared_segments, window_counts[shared_segments])
        _, unique_indices = np.unique(self._kinds[windows], return_index=True)
        windows = windows[unique_indices]
        segment_ids = segment_ids[unique_indices]

        part_ids = np.zeros(len(windows), np.int64)
        if total_windows.max() > windows_per_merge:
            num_parts = -(-total_windows[segment_ids] // windows_per_merge)
            part_ids = (
                substring_hashes(self._data, self._length)[windows].view(np.int64)
                % num_parts
            )
        run_order = np.lexsort((self._ranks[windows], part_ids, segment_ids))
        windows = windows[run_order]
        segment_ids = segment_ids[run_order]
        part_ids = part_ids[run_order]

        run_starts = np.flatnonzero(is_run_start(segment_ids, part_ids))
        run_offsets = np.append(run_starts, len(windows))
        starts = np.minimum.reduceat(windows, run_starts)
        lengths = np.maximum.reduceat(windows, run_starts) - starts + self._length
        return {
            **self._locate(
                starts, ~np.logical_and.reduceat(self._repeated[windows], run_starts)
            ),
            "anchor": anchors[segment_ids[run_starts]],
            "part": part_ids[run_starts],
            "excerpt": as_binaries(
                self._data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
            ),
            "places": as_binaries(
                (windows - starts[parent_indices(run_offsets)]).astype("<u2"),
                2 * run_offsets,
            ),
        }

    def _locate(
        self, offsets: np.ndarray, is_selected: np.ndarray
    ) -> dict[str, pa.Array]:
        """Map shard offsets to document keys and ``start`` offsets, with nulls where ``is_selected`` is false."""
        piece_ids = np.searchsorted(self._bounds, offsets, "right") - 1
        key_columns = {
            name: self._pieces[name].take(pa.array(piece_ids, mask=~is_selected))
            for name in DOCUMENT_KEY
        }
        return {
            **key_columns,
            "start": pa.array(offsets + self._shifts[piece_ids], mask=~is_selected),
        }


def _merge_across_shards(
    batches: Iterator[pa.RecordBatch], length: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    merge_groups = groupby(rows, lambda row: (row["anchor"], row["part"]))
    spans = (
        span
        for _, sorted_runs in merge_groups
        for span in _find_shared_spans(list(sorted_runs), length)
    )
    while span_batch := list(islice(spans, 10_000)):
        yield pa.RecordBatch.from_pylist(span_batch, schema)


def _find_shared_spans(sorted_runs: list[dict], length: int) -> Iterator[dict]:
    """Yield the byte spans covered by windows that occur in more than one run."""
    if len(sorted_runs) == 1 or all(run["start"] is None for run in sorted_runs):
        return
    offsets_by_run = [np.frombuffer(run["places"], "<u2") for run in sorted_runs]
    windows_by_run = [
        np.ndarray(
            len(run["excerpt"]) - length + 1, f"S{length}", run["excerpt"], strides=1
        )[offsets]
        for run, offsets in zip(sorted_runs, offsets_by_run)
    ]
    merged, is_shared = merge_runs(windows_by_run)
    for run, offsets, windows in zip(sorted_runs, offsets_by_run, windows_by_run):
        if run["start"] is not None and len(
            match_offsets := offsets[is_shared[np.searchsorted(merged, windows)]]
        ):
            match_offsets = np.sort(match_offsets).astype(np.int64) + run["start"]
            for span_offsets in np.split(
                match_offsets, np.flatnonzero(np.diff(match_offsets) > length) + 1
            ):
                yield {
                    **run,
                    "start": span_offsets[0],
                    "end": span_offsets[-1] + length,
                }
