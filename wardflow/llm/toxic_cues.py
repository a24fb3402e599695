"""Weak supervision: infer token-level labels from document-level labels.

Most words in a toxic text are benign, so tagging them all would give no training signal. A feature is a
*candidate* if it is far more common in toxic texts than in clean ones. Many rare candidates qualify by chance,
in which case a stronger candidate explains the same texts. A candidate therefore becomes a *cue* only if it is
among the strongest in enough of the toxic texts that contain it. A token in a toxic text is tagged if it has a
cue, unless one of its more specific features is known to be benign.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    explode,
    expr,
    left,
    lit,
    when,
)

from wardflow.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    is_first_occurrence,
    factorize_rows,
    parent_indices,
    reduce_per_list,
    mix64,
)
from wardflow.llm.frames import settle, make_text_udf
from wardflow.llm.token_features import PREFIX_LENGTHS, tokenise
from wardflow.llm.words import hash_ngrams, build_ngrams

_MIN_ODDS_RATIO = 12
_MIN_DOCUMENT_FREQUENCY = 1.5
_MAX_OCCURRENCES_PER_TEXT = 4
_MIN_RELATIVE_STRENGTH = 0.5
_MIN_FRACTION = 0.3
_FAMILY_HASHES, _FAMILY_WORDS = 4, 6


def with_blamed_spans(sample: DataFrame) -> DataFrame:
    """Add inferred toxic token ``spans`` to a bounded ``sample`` with ``doc_id``, ``text`` and ``label`` columns."""
    doc_features = _count_features(sample)
    counts = doc_features.groupBy("feature").agg(
        expr("sum(if(label, voice, 0)) AS toxic_texts"),
        expr("sum(if(label, voice * uses, 0)) AS toxic_uses"),
        expr("sum(if(label, 0, voice * uses)) AS clean_uses"),
    )
    counts = settle(counts, "feature-counts")
    [class_ratio] = counts.selectExpr(
        "double(coalesce(sum(toxic_uses), 0) / greatest(sum(clean_uses), 1))"
    ).first()
    counts = counts.withColumn(
        "excess", col("toxic_uses") - _MIN_ODDS_RATIO * class_ratio * col("clean_uses")
    )

    cues = _select_cues(
        doc_features.filter("label"),
        counts.filter(f"excess > 0 AND toxic_texts >= {_MIN_DOCUMENT_FREQUENCY}"),
    )
    prefixes = array(*(left("feature", lit(length)) for length in PREFIX_LENGTHS))
    benign_features = counts.filter(
        f"excess < 0 AND toxic_uses <= {_MAX_OCCURRENCES_PER_TEXT} * clean_uses"
    )
    exceptions = [
        row.feature
        for row in benign_features.filter(
            exists(prefixes, lambda prefix: prefix.isin(cues))
        ).collect()
    ]

    spans_schema = "spans array<struct<start: bigint, end: bigint>>"
    spans_udf = make_text_udf(
        partial(_find_cue_spans, cues=cues, exceptions=exceptions), spans_schema
    )
    return sample.withColumn(
        "spans", spans_udf(when(col("label"), col("text")))["spans"]
    )


def _count_features(sample: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each ``feature`` per document.

    Near-duplicates, identified by a shared MinHash value, split one document's weight (``voice``) between them.
    """
    features_udf = make_text_udf(
        _extract_features,
        "held array<struct<feature: string, uses: int>>, family array<bigint>",
    )
    doc_features = settle(
        sample.select("doc_id", "label", features_udf("text").alias("text")),
        "sample-features",
    )
    minhashes = doc_features.select("doc_id", explode("text.family").alias("family"))
    doc_weights = (
        minhashes.join(
            broadcast(minhashes.groupBy("family").agg(expr("count(*) AS relatives"))),
            "family",
        )
        .groupBy("doc_id")
        .agg(expr("cast(1 / max(relatives) AS decimal(7, 6)) AS voice"))
    )
    return doc_features.join(broadcast(doc_weights), "doc_id").selectExpr(
        "doc_id", "label", "voice", "inline(text.held)"
    )


def _select_cues(toxic_doc_features: DataFrame, candidates: DataFrame) -> list[str]:
    is_top_candidate = col("excess") >= _MIN_RELATIVE_STRENGTH * F.max("excess").over(
        Window.partitionBy("doc_id")
    )
    cues = (
        toxic_doc_features.join(broadcast(candidates), "feature")
        .withColumn("leads", is_top_candidate)
        .groupBy("feature", "toxic_texts")
        .agg(expr("sum(if(leads, voice, 0)) AS leads_in"))
        .filter(
            f"leads_in >= greatest({_MIN_FRACTION} * toxic_texts, {_MIN_DOCUMENT_FREQUENCY})"
        )
    )
    return [row.feature for row in cues.collect()]


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    tokens = tokenise(texts)
    words = tokens.words
    encoded = tokens.features.dictionary_encode()
    features = tokens.by_spelling(encoded.indices)
    is_distinct = (np.diff(features, axis=0, prepend=-1) != 0).T[words.codes]
    text_indices = np.repeat(parent_indices(words.bounds), is_distinct.sum(axis=1))
    feature_codes = features.T[words.codes][is_distinct]
    pair_codes = factorize_rows(text_indices, feature_codes)
    is_first = is_first_occurrence(pair_codes)
    feature_counts = {
        "feature": encoded.dictionary.take(feature_codes[is_first]),
        "uses": np.bincount(pair_codes).clip(max=_MAX_OCCURRENCES_PER_TEXT),
    }

    ngram_columns, ngram_bounds = build_ngrams(words, _FAMILY_WORDS)
    hashes = hash_ngrams(words, ngram_columns)
    minhashes = [
        reduce_per_list(np.minimum, hashes := mix64(hashes), ngram_bounds)
        for _ in range(_FAMILY_HASHES)
    ]
    return {
        "held": as_lists(
            feature_counts,
            sizes_to_offsets(np.bincount(text_indices[is_first], minlength=len(texts))),
        ),
        "family": pa.array(np.stack(minhashes, axis=1).view(np.int64).tolist()),
    }


def _find_cue_spans(
    texts: pa.Array, cues: list[str], exceptions: list[str]
) -> dict[str, pa.Array]:
    tokens = tokenise(texts)
    words = tokens.words
    cue_masks, benign_masks = (
        tokens.by_spelling(
            pc.is_in(tokens.features, pa.array(feature_names, pa.large_string()))
        )
        for feature_names in (cues, exceptions)
    )
    is_toxic_word = np.zeros(len(words.vocabulary), bool)
    for is_cue, is_benign in zip(cue_masks, benign_masks):
        is_toxic_word = is_cue | is_toxic_word & ~is_benign
    is_toxic_token = is_toxic_word[words.codes]
    text_indices = parent_indices(words.bounds)[is_toxic_token]
    spans = {
        "start": tokens.offsets(words.starts[is_toxic_token], text_indices),
        "end": tokens.offsets(words.ends[is_toxic_token], text_indices),
    }
    return {"spans": as_lists(spans, sizes_to_offsets(is_toxic_token)[words.bounds])}
