"""Train a custom sentiment classifier on human-labelled texts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.functions.draws import uniform_draw
from stayline.functions.text import is_blank, words
from stayline.models.mllib_models import build_logistic_model
from stayline.models.splits import TEST, TRAIN, count_classes
from stayline.models.term_regression import fit_term_weights
from stayline.models.training import MAX_MLLIB_ROWS, fit_pipeline
from stayline.operators.sentiment import NEGATIVE, POSITIVE, Scorer, signed_confidence
from stayline.operators.statistics import exact_quantile
from stayline.sources.small import collect_at_most

NUM_HASH_FEATURES = 2**16
# Relative convergence tolerance for the loss. The iteration count is effectively unlimited.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2**31 - 1
# A text with more than this percentage of all ratings is assigned a split explicitly, not randomly.
COMMON_TEXT_PERCENT = 2


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with non-blank text and a positive or negative label."""
    return ratings.where(
        F.col("label").isin(POSITIVE, NEGATIVE) & ~is_blank(F.col("text"))
    )


def with_text_split(
    ratings: DataFrame, test_percent: int = 20, seed: int = 42
) -> DataFrame:
    """Add a train/test ``split`` that keeps all ratings of a text (case-insensitive) together.

    Under random assignment, one text with a third of the ratings would skew the split ratio. The
    few frequent texts therefore stay in the training set, unless the rest cannot fill the test set.
    """
    split_key = uniform_draw(seed, "text split", F.lower("text"))
    size = ratings.count()
    text_counts = ratings.groupBy(split_key).count()
    is_common = F.col("count") * 100 > size * COMMON_TEXT_PERCENT
    common_counts = dict(
        collect_at_most(text_counts.where(is_common), 100 // COMMON_TEXT_PERCENT)
    )
    rare_size = size - sum(common_counts.values())

    test_rows_needed = size * test_percent / 100
    common_test_keys = []
    for key, row_count in sorted(common_counts.items()):
        if (
            rare_size < test_rows_needed
            and row_count <= test_rows_needed + size * COMMON_TEXT_PERCENT / 100
        ):
            common_test_keys.append(key)
            test_rows_needed -= row_count

    is_test = split_key.isin(common_test_keys)
    if rare_size and test_rows_needed > 0:
        rare_key = F.when(~split_key.isin(list(common_counts)), split_key)
        is_test |= rare_key <= exact_quantile(
            ratings, rare_key, min(1.0, test_rows_needed / rare_size)
        )
    return ratings.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def train_scorer(ratings: DataFrame) -> Scorer:
    """Fit a logistic regression on hashed unigrams and bigrams; bigrams capture "not great".

    The scorer adds ``predicted_label`` and the signed confidence as ``sentiment_score``.
    """
    size = ratings.count()
    if not size:
        raise InvalidInputError(
            "There are no usable ratings to train a sentiment classifier on"
        )
    stages = [
        HashingTF(
            inputCol="_terms",
            outputCol="_present",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="_present", outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_is_positive",
            family="binomial",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            regParam=1 / size,
            standardization=False,
        ),
    ]
    examples = ratings.withColumn(
        "_is_positive", (F.col("label") == POSITIVE).cast("int")
    )
    examples = _with_terms(examples)
    if size > MAX_MLLIB_ROWS and _has_two_classes(examples, size):
        # Compute the same feature indices as HashingTF.
        indices = F.transform(
            "_terms", lambda term: F.pmod(F.hash(term), F.lit(NUM_HASH_FEATURES))
        )
        hashed = examples.select(F.array_distinct(indices), "_is_positive").toDF(
            "terms", "label"
        )
        fitted_params = fit_term_weights(hashed, size, NUM_HASH_FEATURES, TOLERANCE)
        regression = build_logistic_model(
            ratings.sparkSession, stages[-1], *fitted_params
        )
        model = PipelineModel([*stages[:-1], regression])
    else:
        model = fit_pipeline(stages, examples)

    def score(texts: DataFrame) -> DataFrame:
        positive_prob = vector_to_array("probability")[1]
        label = F.when(positive_prob >= 0.5, POSITIVE).otherwise(NEGATIVE)
        signed_score = signed_confidence(
            label, F.greatest(positive_prob, 1 - positive_prob)
        )
        return model.transform(_with_terms(texts)).select(
            *texts.columns,
            label.alias("predicted_label"),
            signed_score.alias("sentiment_score"),
        )

    return Scorer("trained_classifier", score)


def _has_two_classes(examples: DataFrame, size: int) -> bool:
    """Check that every example is labelled and both classes occur, so the loss has a minimum."""
    class_counts = count_classes(examples, "_is_positive")
    return all(class_counts) and sum(class_counts) == size


def _with_terms(texts: DataFrame) -> DataFrame:
    """Add unigrams and bigrams as integer hashes, which MLlib handles much faster than strings."""
    tokens = F.col("_tokens")
    unigrams = F.transform(words(F.col("text")), lambda word: F.hash(word))
    bigrams = F.transform(
        tokens, lambda token, index: F.hash(token, F.get(tokens, index + 1))
    )
    return texts.withColumn("_tokens", unigrams).withColumn(
        "_terms", F.concat(tokens, bigrams)
    )
