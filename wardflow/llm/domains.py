"""A naive Bayes domain classifier that uses only DataFrame operations for training and inference."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from wardflow.llm.frames import (
    DOCUMENT_KEY,
    sample_labelled_documents,
    settle,
    select_keyed_texts,
    with_texts,
)

MAX_EXAMPLES = 20_000

# Words are hashed into buckets. These two limits bound the size of the model, which is broadcast.
BUCKETS = 2**16
MAX_DOMAINS = 64

# Naive Bayes assumes words are independent, so it is overconfident on long texts, even mixed-domain ones. Scaling
# a text's mean log-likelihood by at most this many words keeps the posteriors from saturating.
EVIDENCE_WORDS = 3

# Weight for interpolating each domain's word distribution with the mean across domains. Unlike additive smoothing,
# this does not favour the largest domain on small training sets.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: ``domains``, their ``log_priors``, and per-domain ``log_likelihoods`` for each ``bucket``."""

    domains: list[str]
    log_priors: list[float]
    buckets: DataFrame


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train on the full text of up to ``max_examples`` documents. ``labels`` has ``doc_id`` and ``domain`` columns.

    Null domains, missing documents and texts without words are ignored. If no examples remain, ``domains`` is empty.
    """
    sample = sample_labelled_documents(
        documents, labels.selectExpr("doc_id", "string(domain) AS label"), max_examples
    )
    bucket_counts = settle(
        with_texts(sample, documents)
        .select("label", posexplode(_words()).alias("place", "word"))
        .groupBy("label", _bucket())
        .agg(expr("count(*) AS uses"), expr("count_if(place = 0) AS texts")),
        "domain-words",
    )
    domain_totals = bucket_counts.groupBy("label").agg(
        expr("sum(uses) AS uses"), expr("sum(texts) AS texts")
    )
    domains = domain_totals.orderBy("label").take(MAX_DOMAINS + 1)
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains.")

    def compute_frequency(domain) -> Column:
        return (
            F.sum(when(col("label") == domain.label, col("uses")).otherwise(0))
            / domain.uses
        )

    frequencies = (
        array(*map(compute_frequency, domains))
        .cast("array<double>")
        .alias("frequencies")
    )
    mean_sql = "aggregate(frequencies, 0D, (sum, one) -> sum + one) / size(frequencies)"
    smoothed_sql = f"transform(frequencies, own -> ln({1 - _SMOOTHING} * own + {_SMOOTHING} * {mean_sql}))"
    return DomainClassifier(
        [domain.label for domain in domains],
        [math.log(domain.texts) for domain in domains],
        bucket_counts.groupBy("bucket")
        .agg(frequencies)
        .selectExpr("bucket", f"{smoothed_sql} AS log_likelihoods"),
    )


def domain_posteriors(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` and ``posteriors`` (in domain order) for each distinct id and text.

    Tokens are split on whitespace. Texts with no tokens, or only unseen ones, fall back to the priors.
    Token scores are aggregated map-side, so only one row per document is shuffled.
    """
    domain_indices = range(len(classifier.domains))
    evidence = (
        expr(f"coalesce(sum(log_likelihoods[{i}]), 0) AS evidence_{i}")
        for i in domain_indices
    )
    weight_sql = f"{EVIDENCE_WORDS} / greatest(n_tokens, {EVIDENCE_WORDS}) / n_rows"
    scores = (
        expr(f"evidence_{i} * {weight_sql}") + classifier.log_priors[i]
        for i in domain_indices
    )
    doc_cols = [*DOCUMENT_KEY, "n_rows", "n_tokens"]
    return (
        select_keyed_texts(documents)
        .select(*DOCUMENT_KEY, posexplode_outer(_words()).alias("place", "word"))
        .select(*DOCUMENT_KEY, "place", _bucket())
        .join(broadcast(classifier.buckets), "bucket", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS n_rows"),
            expr("count(place) AS uses"),
            *evidence,
        )
        .selectExpr("*", "uses div n_rows AS n_tokens")
        .select(*doc_cols, array(*scores).cast("array<double>").alias("scores"))
        .selectExpr(
            *doc_cols,
            "transform(scores, score -> exp(score - array_max(scores))) AS odds",
        )
        .selectExpr("*", "aggregate(odds, 0D, (sum, one) -> sum + one) AS total")
        .selectExpr(*doc_cols, "transform(odds, one -> one / total) AS posteriors")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"\S+"), 0)


def _bucket() -> Column:
    return expr(f"if(word IS NULL, NULL, pmod(xxhash64(word), {BUCKETS})) AS bucket")
