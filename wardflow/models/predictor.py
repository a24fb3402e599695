"""Linear models that train on rows before a cutoff date and score rows on or after it.

Categorical features are hashed into a fixed-size vector, so no vocabulary is ever collected. Patient and doctor
ids are target-encoded from their earlier rows and also used as categorical features. Regularization keeps an id's
own coefficient near 0 unless it covers a substantial share of the rows, like a duty doctor, who would otherwise
bias the coefficient of a whole specialty.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from wardflow.operators.joins import lookup
from wardflow.operators.sizes import repartition_if_small
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.session import run_concurrently
from wardflow.sources.scratch import stage_measured
from wardflow.sources.store import BatchFolder, BatchMetadata

log = logging.getLogger(__name__)

HASHED_FEATURES = 2**13
FIT_SETTINGS = {"regParam": 1e-3, "standardization": False, "maxIter": 50, "tol": 1e-5}

# Target encodings are smoothed toward the global mean with this many pseudo-observations.
HISTORY_PRIOR_ROWS = 10
# Target encodings are small. Scale them up to match the other features, since regularization is scale-sensitive.
HISTORY_SCALE = 10


@dataclass(frozen=True)
class Predictor:
    """Specification of a model and its input features.

    Input rows have a unique ``row_id``, an ``appointment_date``, a numeric ``label`` that is null where
    unknown, and the ``categories``, ``numbers`` and ``history_keys`` columns. For a ``binary`` model the label
    is 0 or 1, and the prediction is the probability of 1.
    """

    name: str
    row_id: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    history_keys: tuple[str, ...]
    binary: bool

    def train(
        self, warehouse: Warehouse, df: DataFrame, cutoff: date, run: Run
    ) -> None:
        """Train on the labelled rows dated before ``cutoff`` and overwrite the stored model."""
        labelled = df.filter(
            (col("appointment_date") < cutoff) & col("label").isNotNull()
        )
        labelled = labelled.select(
            self.row_id, "label", *self.categories, *self.numbers, *self.history_keys
        )

        def fit_and_save(path: str) -> BatchMetadata:
            label_mean = expr("coalesce(avg(label), 0)")
            examples, training_stats = stage_measured(
                labelled, f"{self.name}-examples", average=label_mean
            )

            def write_history(key: str) -> None:
                history = examples.groupBy(key).agg(
                    expr("count(*) AS seen"), expr("sum(label) AS total")
                )
                history.write.parquet(f"{path}/{key}")

            run_concurrently(warehouse.spark, write_history, self.history_keys)
            if training_stats["rows"]:
                examples = repartition_if_small(examples, self.row_id)
                features = self._features(
                    examples, path, training_stats, in_history=True
                )
                self._learner().fit(features).save(f"{path}/weights")
            return training_stats

        batch = self._folder(warehouse).replace_all(run.run_id, fit_and_save)
        log.info(
            "Model %s learnt from %d rows and is stored in %s",
            self.name,
            batch.facts["rows"],
            batch.path,
        )

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add the stored model's ``prediction`` to ``df``, or 0 if the training set was empty."""
        batch = self._folder(warehouse).latest()
        if not batch.facts["rows"]:
            return df.withColumn("prediction", lit(0.0))
        features = self._features(df, batch.path, batch.facts, in_history=False)
        model = (
            LogisticRegressionModel if self.binary else LinearRegressionModel
        ).load(f"{batch.path}/weights")
        prediction = (
            vector_to_array(col("probability"))[1] if self.binary else col("prediction")
        )
        return model.transform(features).select(
            *df.columns, prediction.alias("prediction")
        )

    def _learner(self) -> LogisticRegression | LinearRegression:
        if self.binary:
            return LogisticRegression(family="binomial", **FIT_SETTINGS)
        return LinearRegression(solver="l-bfgs", **FIT_SETTINGS)

    def _folder(self, warehouse: Warehouse) -> BatchFolder:
        return warehouse.folder(f"models/{self.name}")

    def _features(
        self, df: DataFrame, path: str, training_stats: BatchMetadata, in_history: bool
    ) -> DataFrame:
        """Add the ``features`` vector. With ``in_history``, use leave-one-out encoding to avoid target leakage."""
        label_count, label_sum = (
            ("(seen - 1)", "(total - label)") if in_history else ("seen", "total")
        )
        target_encoding = f"coalesce(({label_sum} - {label_count} * {training_stats['average']}D) / ({label_count} + {HISTORY_PRIOR_ROWS}), 0)"
        encoded = df
        for key in self.history_keys:
            history = df.sparkSession.read.schema(
                f"{key} bigint, seen bigint, total double"
            ).parquet(f"{path}/{key}")
            encoded = (
                lookup(encoded, history, key, spread_by=self.row_id, skew_of=df)
                .selectExpr(
                    "*", f"{HISTORY_SCALE} * {target_encoding} AS {key}_history"
                )
                .drop("seen", "total")
            )
        categorical_columns = [*self.categories, *self.history_keys]
        hasher = FeatureHasher(
            inputCols=[
                *categorical_columns,
                *self.numbers,
                *(f"{key}_history" for key in self.history_keys),
            ],
            categoricalCols=categorical_columns,
            numFeatures=HASHED_FEATURES,
            outputCol="features",
        )
        return hasher.transform(encoded)
