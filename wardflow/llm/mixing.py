"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``n_tokens`` and domain ``posteriors``, sampled at ``rate``, is expected to contribute
``rate * n_tokens * posterior`` tokens to each domain. Sampling rates are fitted by projected gradient descent on

    sum over domains of (expected tokens - target tokens) ** 2 / tokens in the corpus

starting at 1 and clipped to ``[0, max_rate]``. Each step is one aggregation over a narrow table of all documents,
and only one total per domain is collected to the driver. No Python runs on the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wardflow.llm.domains import DomainClassifier, domain_posteriors
from wardflow.llm.frames import (
    DOCUMENT_KEY,
    join_as_struct,
    explode_by_row_count,
    settle,
    materialize_for_join,
)
from wardflow.operators.ordering import add_exclusive_running_sum

log = logging.getLogger(__name__)

MAX_RATE = 4.0
MAX_STEPS = 60
TOLERANCE = 1e-3

_STEPS_PER_STAGE = 8
# Treat the weights as infeasible if the fit has not converged after this many token budget reductions.
_MAX_BUDGET_ATTEMPTS = 12
# Sum fractional rates as fixed-point integers so that sampling does not depend on summation order.
_PARTS_PER_COPY = 2**24


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and per-domain token counts: ``natural`` (original), ``targets`` and ``expected``."""

    fitted: DataFrame
    natural: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    def rates(self, seed: int = 0) -> DataFrame:
        """Return each row's ``n_tokens``, ``posteriors`` by domain, sampling ``rate`` and sampled ``copies``."""
        posteriors_by_domain = map_from_arrays(
            lit(list(self.natural)).cast("array<string>"), "posteriors"
        )
        sampled = self._drawn(seed).withColumn("posteriors", posteriors_by_domain)
        return explode_by_row_count(
            sampled.select(
                "doc_id", "n_tokens", "posteriors", "rate", "copies", "n_rows"
            )
        )

    def resample(
        self, documents: DataFrame, seed: int = 0, *, systematic: bool = False
    ) -> DataFrame:
        """Return each row ``copies`` times, unchanged. ``documents`` must be the corpus the mixture was fitted to.

        ``systematic`` sampling uses the same probabilities as :meth:`rates` but stays closer to the expected tokens.
        """
        copy_counts = (
            self._drawn_systematically(seed) if systematic else self._drawn(seed)
        )
        changed_counts = materialize_for_join(
            copy_counts.filter("copies != 1").select(*DOCUMENT_KEY, "copies"), "copies"
        )
        joined, sample_col = join_as_struct(documents, changed_counts)
        return joined.withColumn(
            sample_col,
            explode(expr(f"array_repeat(0, coalesce({sample_col}.copies, 1))")),
        ).drop(sample_col)

    def _drawn(self, seed: int) -> DataFrame:
        """Stochastically round each rate to ``copies``, using a seeded hash so that reruns are deterministic."""
        uniform = shiftrightunsigned(xxhash64(*DOCUMENT_KEY, lit(seed)), 32) / 2**32
        return self.fitted.withColumn(
            "copies", floor(col("rate") + uniform).cast("int")
        )

    def _drawn_systematically(self, seed: int) -> DataFrame:
        """Round rates by systematic sampling, reducing the variance that long documents cause in :meth:`_drawn`.

        Documents are partitioned by most likely domain and ordered by length. Starting from a hashed offset, a rate
        is rounded up whenever the running sum of fractional rates reaches the next integer.
        """
        domain = expr("coalesce(array_position(posteriors, array_max(posteriors)), 0)")
        with_fractions = self.fitted.withColumns(
            {"domain": domain, "parts": floor(col("rate") % 1 * _PARTS_PER_COPY)}
        )
        order_by = [desc("n_tokens"), xxhash64(*DOCUMENT_KEY, lit(seed))]
        offset = pmod(xxhash64("domain", lit(seed)), _PARTS_PER_COPY)
        is_rounded_up = (offset + col("parts_before")) % _PARTS_PER_COPY + col(
            "parts"
        ) >= _PARTS_PER_COPY
        with_running_sum = add_exclusive_running_sum(
            with_fractions, order_by, "parts", "parts_before", within=["domain"]
        )
        return with_running_sum.withColumn(
            "copies", floor("rate").cast("int") + is_rounded_up.cast("int")
        )


@dataclass(frozen=True)
class _FitResult:
    """Result of a gradient descent run, which has converged if ``expected`` is within ``allowed`` of ``targets``."""

    rates: DataFrame
    targets: list[float]
    expected: list[float]
    allowed: float

    @property
    def is_met(self) -> bool:
        return math.dist(self.expected, self.targets) <= self.allowed


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    tokens: float | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit sampling rates so that expected tokens per domain are proportional to ``weights`` and sum to ``tokens``.

    The token budget defaults to the corpus size, or less if the scarcest domain cannot supply its share at
    ``max_rate``. This default is reduced further only if the fit is not within ``tolerance`` after ``max_steps`` and a
    smaller budget converges. Domains without a weight have a target of 0. Weights for domains unknown to the
    classifier are ignored; if none remain, or the corpus has no tokens, the original mixture is preserved. Texts
    without tokens keep their initial rate, and duplicate rows are counted individually. If the targets are infeasible
    or not reached within ``max_steps``, a warning is logged and a best-effort fit is returned.
    """
    if not max_rate > 0 or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "The highest rate must be positive, and weights finite and not negative."
        )
    domains = classifier.domains
    rates = settle(domain_posteriors(documents, classifier), "posteriors").selectExpr(
        "*", "1D AS rate", "0D AS pace"
    )
    corpus_tokens = _expected_tokens(rates, len(domains))
    targets = _target_tokens(
        corpus_tokens, [weights.get(domain, 0) for domain in domains], tokens, max_rate
    )

    def optimize_rates(
        rates: DataFrame, expected: list[float], targets: list[float]
    ) -> _FitResult:
        lookahead = expected
        max_error = tolerance * sum(targets)
        for step in range(1, max_steps + 1):
            rates = _apply_gradient_step(
                rates,
                _gradients(lookahead, targets, corpus_tokens),
                max_rate,
                _momentum(step - 1),
            )
            if step % _STEPS_PER_STAGE == 0:
                rates = settle(rates, "rates")
            previous, expected = expected, _expected_tokens(rates, len(domains))
            lookahead = [
                current + _momentum(step) * (current - prev)
                for current, prev in zip(expected, previous)
            ]
            if math.dist(expected, targets) <= max_error:
                break
        return _FitResult(rates, targets, expected, max_error)

    fit = trial = optimize_rates(rates, corpus_tokens, targets)
    for _ in range(_MAX_BUDGET_ATTEMPTS if tokens is None else 0):
        if (
            trial.is_met
            or not tolerance
            < (fraction := _feasible_budget_fraction(trial, corpus_tokens, max_rate))
            < 1
        ):
            break
        trial = optimize_rates(
            settle(trial.rates, "rates"),
            trial.expected,
            [fraction * target for target in trial.targets],
        )
    if trial.is_met:
        fit = trial
    else:
        log.warning(
            "The mixture gives %s tokens of %s instead of %s.",
            fit.expected,
            domains,
            targets,
        )
    totals = (corpus_tokens, fit.targets, fit.expected)
    return Mixture(
        fit.rates.drop("pace"), *(dict(zip(domains, total)) for total in totals)
    )


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    totals = (
        expr(f"coalesce(sum(n_rows * n_tokens * rate * posteriors[{i}]), 0)")
        for i in range(n_domains)
    )
    return list(rates.agg(*totals).first()) if n_domains else []


def _target_tokens(
    corpus_tokens: list[float],
    weights: list[float],
    tokens: float | None,
    max_rate: float,
) -> list[float]:
    if not sum(weights) or not sum(corpus_tokens):
        return corpus_tokens
    shares = [weight / sum(weights) for weight in weights]
    if tokens is None:
        tokens = min(
            sum(corpus_tokens),
            *(
                max_rate * size / share
                for size, share in zip(corpus_tokens, shares)
                if share
            ),
        )
    return [tokens * share for share in shares]


def _feasible_budget_fraction(
    fit: _FitResult, corpus_tokens: list[float], max_rate: float
) -> float:
    """Return the fraction of the token budget to retry with after a fit fails to converge.

    Starts from the lowest expected-to-target ratio of any domain, with half the tolerance as slack. Documents span
    domains, so even that may be infeasible. Weighting each domain by its deficit gives an upper bound: the weighted
    targets cannot exceed the total score of all positive-score documents sampled at ``max_rate``. The budget also
    shrinks by at least the remaining error, since it would otherwise approach that bound too slowly.
    """
    min_target_ratio = min(
        (current + fit.allowed / 2) / target
        for current, target in zip(fit.expected, fit.targets)
        if target
    )
    deficits = [-grad for grad in _gradients(fit.expected, fit.targets, corpus_tokens)]
    target_score = sum(
        deficit * target for deficit, target in zip(deficits, fit.targets)
    )
    doc_score = expr("n_rows * n_tokens") * sum(
        col("posteriors")[i] * deficit for i, deficit in enumerate(deficits)
    )
    max_score = (
        max_rate * fit.rates.agg(F.sum(greatest(doc_score, lit(0.0)))).first()[0]
    )
    relative_error = math.dist(fit.expected, fit.targets) / sum(fit.targets)
    return round(
        min(
            min_target_ratio,
            max_score / target_score if target_score > 0 else 1,
            1 / (1 + relative_error),
        ),
        9,
    )


def _gradients(
    expected: list[float], targets: list[float], corpus_tokens: list[float]
) -> list[float]:
    return [
        (current - target) / size if size else 0
        for current, target, size in zip(expected, targets, corpus_tokens)
    ]


def _momentum(completed_steps: int) -> float:
    """Return the Nesterov momentum coefficient."""
    return max(completed_steps - 1, 0) / (completed_steps + 2)


def _apply_gradient_step(
    rates: DataFrame, domain_gradients: list[float], max_rate: float, momentum: float
) -> DataFrame:
    """Apply one projected gradient step to every document, storing the change in rate in ``pace``.

    Rate changes are weighted by the document's token count. In that metric the objective's curvature is at most 1,
    so a step size of 1 is safe. Gradients are rounded so that the rates do not depend on summation order.
    """
    gradient = sum(
        col("posteriors")[i] * round(grad, 9) for i, grad in enumerate(domain_gradients)
    )
    unclipped_rate = when(
        col("n_tokens") > 0, col("rate") + momentum * col("pace") - gradient
    ).otherwise(col("rate"))
    return (
        rates.withColumn(
            "next", least(greatest(unclipped_rate, lit(0.0)), lit(max_rate))
        )
        .withColumns({"rate": col("next"), "pace": col("next") - col("rate")})
        .drop("next")
    )
