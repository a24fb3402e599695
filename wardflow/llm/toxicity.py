"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents from its marginals.

The CRF is trained on labelled tokens: annotated spans when available, otherwise the tokens that best explain
the document-level labels. Training uses a bounded sample. Each task fits a CRF to one shard of the sample, and
the weights are averaged (Mann, McDonald, Mohri, Silberman and Walker, 2009).

Scoring processes each text within its partition, without truncation or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, make_valid_utf8, rank, xxhash64

from wardflow.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    parent_indices,
    reduce_per_list,
)
from wardflow.llm.chain import marginals, maximise_likelihood
from wardflow.llm.frames import (
    sample_labelled_documents,
    settle,
    make_text_udf,
    with_texts,
)
from wardflow.llm.token_features import Tokens, tokenise
from wardflow.llm.toxic_cues import with_blamed_spans

THRESHOLD = 0.3

# Training sample limits, split evenly between the labels. The byte limit also caps the broadcast model's size.
MAX_DOCUMENTS = 8_000
MAX_BYTES = 12 * 2**20
SHARE_BYTES = 2 * 2**20

# Every out-of-vocabulary word has a small toxic probability. Only the excess over this baseline counts;
# otherwise length alone would make a text toxic.
_BACKGROUND = 0.05
_MIN_WEIGHT = 0.01
# Reserved feature names for the bias and coupling weights. Tokens never contain a newline, so these cannot collide.
_BIAS, _COUPLING = "\nbias", "\ncoupling"


class Tagger(NamedTuple):
    """A fitted CRF and the logistic ``calibration`` that converts a text's marginals to a score."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray


def fit_from_document_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> Tagger:
    """Fit a tagger from document-level ``labels``, sampling at most ``max_documents`` and ``max_bytes``.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels with no matching document
    are ignored, and conflicting labels resolve to toxic. Unless both classes are present, the tagger is
    untrained and scores every text near 0.
    """
    doc_labels = labels.selectExpr("doc_id", "boolean(toxic) AS label")
    return _fit_tagger(
        _sample_training_documents(documents, doc_labels, max_documents, max_bytes),
        doc_labels,
        with_blamed_spans,
    )


def fit_from_spans(
    documents: DataFrame,
    annotations: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> Tagger:
    """Fit a tagger like :func:`fit_from_document_labels`, but from the annotated toxic ``spans`` of each ``doc_id``.

    ``spans`` is empty for a clean text. Each span has ``start`` and ``end`` character offsets, and every token
    that starts within it is labelled toxic.
    """

    def with_spans(sample: DataFrame) -> DataFrame:
        spans = annotations.groupBy("doc_id").agg(
            expr("flatten(collect_set(spans)) AS spans")
        )
        return sample.join(spans, "doc_id")

    doc_labels = annotations.selectExpr("doc_id", "array_size(spans) > 0 AS label")
    return _fit_tagger(
        _sample_training_documents(documents, doc_labels, max_documents, max_bytes),
        doc_labels,
        with_spans,
    )


def toxicity(
    spark: SparkSession, tagger: Tagger, text: Column | str = "text"
) -> Column:
    """Return a struct of ``score`` (0 to 1), ``tokens`` (count), ``toxic_tokens`` (expected count) and ``spans``.

    A span is a run of tokens that each have a toxic probability above 0.5. It has zero-based ``start`` and ``end``
    character offsets and its maximum token ``probability``. Null text or text with no tokens has no spans and scores 0.
    """
    broadcast_tagger = spark.sparkContext.broadcast(tuple(tagger))
    schema = """score double, tokens bigint, toxic_tokens double,
        spans array<struct<start: bigint, end: bigint, probability: double>>"""
    return make_text_udf(
        lambda texts: _tag_texts(Tagger(*broadcast_tagger.value), texts), schema
    )(make_valid_utf8(text))


def score_toxicity(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return the ``doc_id`` and :func:`toxicity` fields of every row. Each result depends only on that row's text."""
    scored = documents.select(
        "doc_id", toxicity(documents.sparkSession, tagger).alias("toxicity")
    )
    return scored.select("doc_id", "toxicity.*")


def drop_toxic(
    documents: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold`` unchanged, including those with null or empty text."""
    return documents.filter(
        toxicity(documents.sparkSession, tagger)["score"] < threshold
    )


def _tag_texts(tagger: Tagger, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    tokens = tokenise(texts)
    words = tokens.words
    feature_indices = tokens.by_spelling(
        pc.index_in(tokens.features, tagger.features).fill_null(-1)
    )
    scores = np.append(tagger.weights, 0)[feature_indices].sum(axis=0) + tagger.bias
    probabilities, _ = marginals(scores[words.codes], tagger.coupling, words.bounds)
    token_counts = np.diff(words.bounds)
    expected_toxic = reduce_per_list(
        np.add, np.maximum(probabilities - _BACKGROUND, 0), words.bounds
    )
    return {
        "score": _sigmoid(
            _calibration_features(token_counts, expected_toxic) @ tagger.calibration
        )
        * (token_counts > 0),
        "tokens": token_counts,
        "toxic_tokens": expected_toxic,
        "spans": _extract_toxic_spans(tokens, probabilities),
    }


def _extract_toxic_spans(tokens: Tokens, probabilities: np.ndarray) -> pa.Array:
    words = tokens.words
    toxic_indices = np.flatnonzero(probabilities > 0.5)
    text_indices = np.searchsorted(words.bounds, toxic_indices, "right") - 1
    # Add the text index so that only adjacent tokens in the same text differ by 1.
    span_bounds = np.flatnonzero(
        np.diff(toxic_indices + text_indices, prepend=-2, append=-2) != 1
    )
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    spans = {
        "start": tokens.offsets(
            words.starts[toxic_indices[first]], text_indices[first]
        ),
        "end": tokens.offsets(words.ends[toxic_indices[last]], text_indices[first]),
        "probability": reduce_per_list(
            np.maximum, probabilities[toxic_indices], span_bounds
        ),
    }
    return as_lists(
        spans,
        sizes_to_offsets(
            np.bincount(text_indices[first], minlength=len(words.bounds) - 1)
        ),
    )


def _calibration_features(tokens: np.ndarray, toxic_tokens: np.ndarray) -> np.ndarray:
    """Build one row per text: an intercept and the logs of the smoothed toxic token count and fraction."""
    smoothed_count = toxic_tokens + _BACKGROUND
    return np.stack(
        [
            np.ones(len(tokens)),
            np.log(smoothed_count),
            np.log(smoothed_count / (tokens + 50)),
        ],
        axis=1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _sample_training_documents(
    documents: DataFrame, doc_labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated texts, up to half of each limit per label, into label-stratified shards (``share``)."""
    resolved_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    toxic_docs, clean_docs = (
        sample_labelled_documents(
            documents, resolved_labels.filter(condition), max_documents // 2
        )
        for condition in ("label", "!label")
    )
    label_window = Window.partitionBy("label").orderBy(
        xxhash64("doc_id", "label"), "doc_id"
    )
    sample = settle(
        with_texts(toxic_docs.union(clean_docs), documents)
        .selectExpr("*", "coalesce(octet_length(text), 0) AS size")
        .filter(col("size") <= max_bytes // 2),
        "labelled-texts",
    )
    ranked_docs = sample.drop("text").withColumns(
        {"so_far": F.sum("size").over(label_window), "turn": rank().over(label_window)}
    )
    selected_docs = settle(
        ranked_docs.filter(col("so_far") <= max_bytes // 2).drop("label"),
        "chosen-texts",
    )
    num_shards = selected_docs.selectExpr(
        f"greatest(ceil(sum(size) / {SHARE_BYTES}), 1)"
    ).first()[0]
    return sample.join(broadcast(selected_docs), "doc_id").selectExpr(
        "doc_id",
        "label",
        "make_valid_utf8(text) AS text",
        f"turn % {num_shards} AS share",
    )


def _fit_tagger(
    sample: DataFrame,
    doc_labels: DataFrame,
    with_spans: Callable[[DataFrame], DataFrame],
) -> Tagger:
    tagger = Tagger(
        pa.array([], pa.large_string()),
        np.zeros(0),
        -50.0,
        0.0,
        np.array([-50.0, 0, 0]),
    )
    if sample.select("label").distinct().count() < 2:
        return tagger
    weight_sums = settle(
        with_spans(sample)
        .select("share", xxhash64("share", "doc_id").alias("draw"), "text", "spans")
        .groupBy("share")
        .applyInArrow(_fit_shard, "feature string, weight double")
        .groupBy("feature")
        .agg(
            expr("double(sum(cast(weight AS decimal(12, 8)))) AS weight"),
            expr("count(*) AS shares"),
        ),
        "field-weights",
    )
    is_global_weight = col("feature").isin(_BIAS, _COUPLING)
    global_weights = {
        row.feature: row for row in weight_sums.filter(is_global_weight).collect()
    }
    if not global_weights:
        return tagger
    num_shards = global_weights[_BIAS].shares
    mean_weights = weight_sums.filter(~is_global_weight).withColumn(
        "weight", col("weight") / num_shards
    )
    model = (
        mean_weights.filter(F.abs("weight") > _MIN_WEIGHT)
        .select("feature", "weight")
        .toArrow()
    )
    tagger = tagger._replace(
        features=model["feature"].combine_chunks().cast(pa.large_string()),
        weights=model["weight"].to_numpy(),
        bias=global_weights[_BIAS].weight / num_shards,
        coupling=global_weights[_COUPLING].weight / num_shards,
    )
    return tagger._replace(calibration=_fit_calibration(sample, doc_labels, tagger))


def _fit_shard(share: pa.Table) -> pa.Table:
    """Fit a CRF to one shard and return its weights, or an empty table if the shard has no toxic tokens."""
    share = share.sort_by("draw")
    tokens = tokenise(share["text"].combine_chunks())
    words = tokens.words
    starts = tokens.offsets(words.starts, parent_indices(words.bounds))
    tags = np.zeros(len(words.codes), bool)
    for (first, end), spans in zip(pairwise(words.bounds), share["spans"].to_pylist()):
        for span in spans:
            tags[
                slice(
                    *(
                        first
                        + np.searchsorted(
                            starts[first:end], [span["start"], span["end"]]
                        )
                    )
                )
            ] = True
    if not tags.any():
        return pa.table({"feature": pa.array([], pa.string()), "weight": np.zeros(0)})

    encoded = tokens.features.dictionary_encode()
    features = tokens.by_spelling(encoded.indices)[:, words.codes]
    max_bias = np.log(min(tags.mean(), _BACKGROUND / 5))
    feature_names = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([_BIAS, _COUPLING])]
    )
    return pa.table(
        {
            "feature": feature_names,
            "weight": maximise_likelihood(features, tags, words.bounds, max_bias),
        }
    )


def _fit_calibration(
    sample: DataFrame, doc_labels: DataFrame, tagger: Tagger
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. A ridge penalty keeps it finite under perfect separation."""
    scored = sample.select(
        "label", toxicity(sample.sparkSession, tagger).alias("found")
    )
    rows = sorted(
        scored.select("label", "found.tokens", "found.toxic_tokens").collect()
    )
    labels, tokens, toxic_tokens = np.array(rows, float).T
    features = _calibration_features(tokens, toxic_tokens)
    ridge = np.diag([1e-3, 5.0, 5.0])
    coefficients = np.zeros(3)
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - ridge @ coefficients
        )
    # The sample over-represents the minority class, so correct the intercept to match the overall class prior.
    overall_rate = doc_labels.selectExpr("avg(int(label))").first()[0]
    sample_rate = labels.mean()
    coefficients[0] += np.log(overall_rate / (1 - overall_rate)) - np.log(
        sample_rate / (1 - sample_rate)
    )
    return coefficients
