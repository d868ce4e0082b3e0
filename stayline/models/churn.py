"""Train, compare, persist and apply the churn classifiers.

The default label is derived from three of the input features, so a near-perfect score reflects
target leakage rather than predictive power. To predict future churn, set ``ModelRules.label`` to
an observed outcome.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, ModelRules
from stayline.models.binning import Binner, shared_binning
from stayline.models.blocks import task_count
from stayline.models.boosting import boost
from stayline.models.evaluation import PROBABILITY, classification_metrics
from stayline.models.forest import grow_forest
from stayline.models.mllib_models import build_boosted_model, build_forest_model
from stayline.models.splits import (
    TEST,
    TRAIN,
    select_model_columns,
    require_both_classes,
    with_fold,
    with_split,
)
from stayline.models.training import (
    MAX_MLLIB_ROWS,
    Stages,
    fit_pipeline,
    prepare_training_data,
)
from stayline.models.votes import Votes, read_forest_arrays
from stayline.operators.totals import union_tables
from stayline.session import run_concurrently
from stayline.sources import files
from stayline.sources.schemas import require_columns
from stayline.sources.scratch import ensure_checkpoint_directory, materialize
from stayline.sources.small import collect_at_most, create_small_dataframe

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

# Each concurrent fit caches its own copy of the training data.
MAX_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier and its input columns.

    Random forests use the ``votes`` arrays, when available, for faster but identical scoring.
    """

    fitted: PipelineModel
    votes: Votes | None = field(default=None, compare=False, repr=False)

    @property
    def inputs(self) -> list[str]:
        """The feature column names, in feature vector order."""
        return self.fitted.stages[0].getInputCols()

    def score(self, customers: DataFrame, output: str = PROBABILITY) -> DataFrame:
        """Add the predicted probability of class 1 as the ``output`` column."""
        require_columns(customers, self.inputs, "The table to score")
        if self.votes is not None:
            probability = self.votes.probability(customers.sparkSession, self.inputs)
            return customers.select("*", probability.alias(output))
        probability = vector_to_array("probability")[1].alias(output)
        return self.fitted.transform(customers).select(*customers.columns, probability)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of tree gain, or its absolute standardised coefficient."""
        classifier = self.fitted.stages[-1]
        is_linear = isinstance(classifier, LogisticRegressionModel)
        weights = (
            classifier.coefficients if is_linear else classifier.featureImportances
        )
        return {
            name: abs(float(weight))
            for name, weight in zip(self.inputs, weights.toArray())
        }

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.fitted.save(path)

    @classmethod
    def load(cls, path: str) -> ChurnModel:
        """Load a model written by ``save``."""
        fitted = PipelineModel.load(path)
        *feature_stages, classifier = fitted.stages
        is_forest = isinstance(classifier, RandomForestClassificationModel)
        if not (is_forest and classifier.numClasses == 2 and len(feature_stages) == 1):
            return cls(fitted)
        stage_path = files.join(path, "stages", f"1_{classifier.uid}")
        return cls(fitted, read_forest_arrays(SparkSession.active(), stage_path))


@dataclass(frozen=True)
class ModelSelectionResult:
    """The result of comparing candidate models on the test set."""

    name: str
    model: ChurnModel
    metrics: DataFrame
    predictions: DataFrame
    importance: DataFrame


def fit(
    name: str,
    train_df: DataFrame,
    rules: ModelRules = DEFAULTS.models,
    shared_binner: Binner | None = None,
) -> ChurnModel:
    """Fit the named classifier on all rows of ``train_df``.

    Above ``MAX_MLLIB_ROWS``, tree models use this library's own trainers. These follow the same
    rules and return the same model types as MLlib, but seed sampling by customer, not by partition.
    Fits on the same customers can reuse one ``shared_binning`` through ``shared_binner``.
    """
    if name not in _CANDIDATES:
        raise ValueError(f"Unknown model {name}; choose from {', '.join(_CANDIDATES)}")
    build_stages, rows_per_task = _CANDIDATES[name]
    customers = select_model_columns(train_df, rules)
    if name in _LARGE_DATA_TRAINERS and (size := customers.count()) > MAX_MLLIB_ROWS:
        with (
            nullcontext(shared_binner)
            if shared_binner
            else shared_binning(customers, rules)
        ) as binner:
            return _LARGE_DATA_TRAINERS[name](
                customers.sparkSession, binner, rules, size
            )
    prepared_df, size = prepare_training_data(customers, "customer_id", rows_per_task)
    return ChurnModel(
        fit_pipeline([_build_assembler(rules), *build_stages(rules, size)], prepared_df)
    )


def assign_train_test_split(
    features: DataFrame, rules: ModelRules = DEFAULTS.models
) -> DataFrame:
    """Select the model columns and add ``split``. ``features`` should be cheap to rescan."""
    customers = select_model_columns(features, rules)
    return with_split(
        customers, rules, require_both_classes(customers, rules.label, at_least=2)
    )


def fit_and_score(
    name: str,
    features: DataFrame,
    rules: ModelRules = DEFAULTS.models,
    output: str = PROBABILITY,
) -> DataFrame:
    """Fit on the train split and return every customer's split, label and probability."""
    customers = assign_train_test_split(features, rules)
    model = fit(name, customers.where(F.col("split") == TRAIN), rules)
    return model.score(customers, output).select(
        "customer_id", "split", rules.label, output
    )


def select_model(
    features: DataFrame, rules: ModelRules = DEFAULTS.models
) -> ModelSelectionResult:
    """Fit all candidates, select the one with the highest test AUC, and score all customers.

    Ties are broken by candidate order. The best model is not refitted.
    """
    spark = features.sparkSession
    customers = assign_train_test_split(features, rules)
    train_df, test_df = (
        customers.where(F.col("split") == split) for split in (TRAIN, TEST)
    )
    with shared_binning(train_df, rules) as binner:
        fitted = run_concurrently(
            spark, lambda name: fit(name, train_df, rules, binner), rules.candidates
        )
    models = dict(zip(rules.candidates, fitted))

    def sort_key(row: Row) -> tuple[float, int]:
        return -row.roc_auc, rules.candidates.index(row.model)

    test_scores = union_tables(
        *(
            models[name].score(test_df).withColumn("model", F.lit(name))
            for name in models
        )
    )
    # Materialize the probabilities so that each filter on them does not rerun inference.
    test_scores = materialize(test_scores.select("model", rules.label, PROBABILITY))
    metrics = classification_metrics(test_scores, rules.label, by=["model"])
    ranking = sorted(collect_at_most(metrics, len(models)), key=sort_key)
    best_name = ranking[0].model
    is_best = F.col("model") == best_name
    best_model_col = F.lit(best_name).alias("model")
    scored = models[best_name].score(customers)
    return ModelSelectionResult(
        name=best_name,
        model=models[best_name],
        metrics=create_small_dataframe(spark, ranking, metrics.schema).withColumn(
            "is_best", is_best
        ),
        predictions=scored.select(
            "customer_id", rules.label, PROBABILITY, best_model_col
        ),
        importance=_rank_feature_importances(spark, models[best_name]).select(
            "*", best_model_col
        ),
    )


def cross_validate(
    features: DataFrame,
    model_names: tuple[str, ...] = (LOGISTIC_REGRESSION, RANDOM_FOREST),
    rules: ModelRules = DEFAULTS.models,
) -> DataFrame:
    """Return the out-of-fold probability for each customer and model."""
    customers = select_model_columns(features, rules)
    require_both_classes(customers, rules.label, at_least=rules.folds)
    folds_df = materialize(with_fold(customers, rules))

    def score_fold(model_and_fold: tuple[str, int]) -> DataFrame:
        name, fold = model_and_fold
        model = fit(name, folds_df.where(F.col("fold") != fold), rules)
        scored = model.score(folds_df.where(F.col("fold") == fold))
        # Materialize the scores to release the model, so the models are never all in memory at once.
        fold_scores = materialize(
            scored.select("customer_id", "fold", rules.label, PROBABILITY)
        )
        return fold_scores.select(
            "customer_id", F.lit(name).alias("model"), *fold_scores.columns[1:]
        )

    model_folds = [
        (name, fold) for fold in range(1, rules.folds + 1) for name in model_names
    ]
    return union_tables(
        *run_concurrently(
            features.sparkSession, score_fold, model_folds, MAX_CONCURRENT_FITS
        )
    )


def _rank_feature_importances(spark: SparkSession, model: ChurnModel) -> DataFrame:
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [(*item, position) for position, item in enumerate(ranked, start=1)]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, position int"
    )


def _build_assembler(rules: ModelRules) -> VectorAssembler:
    return VectorAssembler(inputCols=list(rules.inputs), outputCol="features")


def _build_logistic_regression(rules: ModelRules, size: int) -> Stages:
    """Build stages that standardise features and minimise summed log loss + ``0.5 * ||w||^2``."""
    # Compensate for MLlib scaling by the sample standard deviation and averaging the loss.
    stddev_correction = Vectors.dense(
        [math.sqrt(size / (size - 1))] * len(rules.inputs)
    )
    return [
        StandardScaler(withMean=True, inputCol="features", outputCol="scaled"),
        ElementwiseProduct(
            scalingVec=stddev_correction, inputCol="scaled", outputCol="standardised"
        ),
        LogisticRegression(
            featuresCol="standardised",
            labelCol=rules.label,
            family="binomial",
            maxIter=rules.logistic_iterations,
            regParam=1 / size,
            standardization=False,
        ),
    ]


def _build_random_forest(rules: ModelRules, size: int) -> Stages:
    return [
        RandomForestClassifier(
            labelCol=rules.label,
            numTrees=rules.forest_trees,
            maxDepth=rules.forest_depth,
            maxBins=rules.forest_bins,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=rules.seed,
        )
    ]


def _build_boosted_trees(rules: ModelRules, size: int) -> Stages:
    return [
        GBTClassifier(
            labelCol=rules.label,
            maxIter=rules.boosting_trees,
            maxDepth=rules.boosting_depth,
            maxBins=rules.boosting_bins,
            stepSize=rules.boosting_rate,
            subsamplingRate=rules.boosting_sample,
            featureSubsetStrategy=str(
                max(1, int(rules.boosting_sample * len(rules.inputs)))
            ),
            seed=rules.seed,
        )
    ]


def _fit_large_forest(
    spark: SparkSession, binner: Binner, rules: ModelRules, size: int
) -> ChurnModel:
    (estimator,) = _build_random_forest(rules, size)
    blocks, bin_edges = binner(rules.forest_bins, task_count(spark, size, 25_000))
    forest, forest_arrays = build_forest_model(
        spark, estimator, grow_forest(blocks, size, rules), bin_edges
    )
    return ChurnModel(PipelineModel([_build_assembler(rules), forest]), forest_arrays)


def _fit_large_boosted_trees(
    spark: SparkSession, binner: Binner, rules: ModelRules, size: int
) -> ChurnModel:
    (estimator,) = _build_boosted_trees(rules, size)
    ensure_checkpoint_directory(spark)
    blocks, bin_edges = binner(rules.boosting_bins, task_count(spark, size, 100_000))
    gbt_model = build_boosted_model(spark, estimator, *boost(blocks, rules), bin_edges)
    return ChurnModel(PipelineModel([_build_assembler(rules), gbt_model]))


_LARGE_DATA_TRAINERS = {
    RANDOM_FOREST: _fit_large_forest,
    BOOSTED_TREES: _fit_large_boosted_trees,
}
# Model name -> (stage builder, target rows per task). A random forest trains all its trees in
# each pass, so it does much more work per row than the other models.
_CANDIDATES: dict[str, tuple[Callable[[ModelRules, int], Stages], int]] = {
    LOGISTIC_REGRESSION: (_build_logistic_regression, 20_000),
    RANDOM_FOREST: (_build_random_forest, 500),
    BOOSTED_TREES: (_build_boosted_trees, 10_000),
}
