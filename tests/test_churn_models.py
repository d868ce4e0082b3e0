from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stayline.config import DEFAULTS
from stayline.errors import InvalidInputError
from stayline.models import churn
from stayline.models.clusters import cluster_customers
from stayline.models.drift import compute_feature_drift
from stayline.models.evaluation import classification_metrics
from stayline.models.explanations import explain_forest
from stayline.models.splits import with_fold, with_split
from stayline.plans import learning
from stayline.plans.scoring import build_features
from stayline.queries.common import TRAINING_SNAPSHOT
from stayline.sources.inputs import read_feeds
from stayline.sources.store import TableStore
from tests.support import assert_same_rows, assert_same_table

FEATURE_COLUMNS = list(DEFAULTS.models.inputs)


def pairwise_auc(pdf, label_col="churned", score_col="churn_probability"):
    positive, negative = (
        pdf[score_col][pdf[label_col] == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


@pytest.mark.usefixtures("like_a_cluster")
def test_stratified_split_holds_out_random_20_percent(features):
    split_df = with_split(features)
    assert_same_table(with_split(features.repartition(7)), split_df)
    pdf = split_df.toPandas().sort_values("customer_id", ignore_index=True)
    for _, class_pdf in pdf.groupby("churned"):
        assert (class_pdf["split"] == "test").sum() == math.ceil(len(class_pdf) / 5)
    assert abs(np.corrcoef(pdf.index, pdf["split"] == "test")[0, 1]) < 0.07


def test_folds_are_stratified_by_class(features):
    sizes = with_fold(features).toPandas().groupby(["churned", "fold"]).size().unstack()
    assert list(sizes.columns) == [1, 2, 3, 4, 5]
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_training_requires_minimum_customers_per_class(features):
    imbalanced_df = features.where("churned = 0").union(
        features.where("churned = 1").limit(1)
    )
    with pytest.raises(InvalidInputError, match="at least 2 customers in each class"):
        churn.select_model(imbalanced_df)
    with pytest.raises(InvalidInputError, match="at least 5 customers in each class"):
        churn.cross_validate(imbalanced_df)


def test_metrics_handle_no_positive_predictions_or_single_class(table):
    schema = "churned int, churn_probability double"
    assert_same_rows(
        classification_metrics(table(schema, (1, 0.4), (0, 0.4))), [(0.5, 0, 0, 0)]
    )
    assert_same_rows(classification_metrics(table(schema, (1, 0.5))), [(None, 1, 1, 1)])


def test_logistic_regression_matches_newton_solution_fit_on_train_split(features):
    with_constant = features.withColumn("resolution_time_avg", F.lit(24.1))
    scored = churn.fit_and_score(churn.LOGISTIC_REGRESSION, with_constant)
    pdf = scored.join(with_constant.drop("churned"), "customer_id").toPandas()
    is_train = (pdf["split"] == "train").to_numpy()
    inputs = pdf[FEATURE_COLUMNS].drop(columns="resolution_time_avg").to_numpy(float)
    standardised = (inputs - inputs[is_train].mean(axis=0)) / inputs[is_train].std(
        axis=0
    )
    design_matrix = np.column_stack([np.ones(len(pdf)), standardised])

    x = design_matrix[is_train]
    y = pdf["churned"].to_numpy()[is_train]
    penalty = np.diag([0.0] + [1.0] * inputs.shape[1])
    weights = np.zeros(len(penalty))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty @ weights)
    expected = 1 / (1 + np.exp(-design_matrix @ weights))
    assert np.abs(pdf["churn_probability"] - expected).mean() < 1e-4


@pytest.mark.parametrize("name", [churn.RANDOM_FOREST, churn.BOOSTED_TREES])
def test_default_ensembles_learn_label_rule(features, name):
    customers = churn.assign_train_test_split(features)
    model = churn.fit(name, customers.where("split = 'train'"))
    test_pdf = model.score(customers.where("split = 'test'")).toPandas()
    importance = model.importances()

    ensemble = model.fitted.stages[-1]
    assert len(ensemble.trees) == 250 and all(tree.depth > 0 for tree in ensemble.trees)
    assert ensemble.getMinInfoGain() == ensemble.getMinWeightFractionPerNode() == 0
    assert ensemble.getMinInstancesPerNode() == 1
    assert test_pdf["churn_probability"].between(0, 1).all()
    assert pairwise_auc(test_pdf) >= 0.95
    assert sum(importance.values()) == pytest.approx(1)
    assert (
        importance["recency_days"]
        + importance["sentiment_mean"]
        + importance["ticket_volume"]
        > 0.5
    )


def test_model_with_best_test_auc_scores_all_customers(features, small_models):
    selection = churn.select_model(features, small_models.models)
    metrics = selection.metrics.collect()
    predictions = selection.predictions.join(
        with_split(features).select("customer_id", "split"), "customer_id"
    ).toPandas()
    importance = selection.importance.collect()

    assert [row.is_best for row in metrics] == [True, False, False]
    assert metrics[0].roc_auc == max(row.roc_auc for row in metrics)
    assert metrics[0].roc_auc == pytest.approx(
        pairwise_auc(predictions.query("split == 'test'"))
    )
    assert len(predictions) == features.count() and set(predictions["model"]) == {
        metrics[0].model
    }
    assert sorted(row.feature for row in importance) == sorted(FEATURE_COLUMNS)
    assert importance == sorted(
        importance, key=lambda row: (-row.importance, row.feature)
    )


def test_model_selection_breaks_ties_by_candidate_order(features, small_models):
    separable_df = features.withColumns(
        {name: F.col("churned") for name in FEATURE_COLUMNS}
    )
    selection = churn.select_model(separable_df, small_models.models)
    assert [row.roc_auc for row in selection.metrics.collect()] == [1, 1, 1]
    assert selection.name == churn.LOGISTIC_REGRESSION


def test_models_can_score_after_session_uses_observation(spark, features, small_models):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    for name in (churn.LOGISTIC_REGRESSION, churn.RANDOM_FOREST):
        assert churn.fit(name, features, small_models.models).score(features).first()


def test_cross_validation_returns_out_of_fold_predictions(
    features, small_models, store
):
    predictions = learning.cross_validate(features, store, small_models)
    pdf = predictions.toPandas()
    assert (pdf.groupby("customer_id")["fold"].agg(["size", "nunique"]) == [2, 1]).all(
        axis=None
    )
    assert pairwise_auc(pdf.query("model == 'random_forest'")) >= 0.95
    assert pairwise_auc(pdf.query("model == 'logistic_regression'")) >= 0.75
    fold_aucs = [
        (*key, pairwise_auc(fold)) for key, fold in pdf.groupby(["model", "fold"])
    ]
    fold_metrics = store.read("fold_metrics").select("model", "fold", "roc_auc")
    assert_same_rows(
        fold_metrics, [(model, int(fold), auc) for model, fold, auc in fold_aucs]
    )

    folds_df = with_fold(features)
    model = churn.fit(
        churn.RANDOM_FOREST, folds_df.where("fold != 3"), small_models.models
    )
    columns = ["customer_id", "churn_probability"]
    actual = predictions.where("model = 'random_forest' AND fold = 3").select(*columns)
    assert_same_table(actual, model.score(folds_df.where("fold = 3")).select(*columns))


def test_saved_model_matches_model_trained_only_on_snapshot_data(
    spark, larger_folder, features, small_models, store, tmp_path
):
    feeds = read_feeds(spark, larger_folder)
    model_store = TableStore(spark, str(tmp_path / "models"))
    learning.train_on_snapshot(feeds, TRAINING_SNAPSHOT, model_store, small_models)
    predictions = learning.score_with_stored_model(features, model_store, store)

    snapshot = build_features(feeds.dated_through(TRAINING_SNAPSHOT), TRAINING_SNAPSHOT)
    expected = churn.fit(churn.RANDOM_FOREST, snapshot, small_models.models).score(
        features
    )
    columns = ["customer_id", "churned", "churn_probability"]
    assert_same_table(predictions.select(*columns), expected.select(*columns))
    assert (
        predictions.where("in_training").count() == snapshot.count() < features.count()
    )
    assert pairwise_auc(predictions.toPandas()) >= 0.75


def test_lapse_model_predicts_lapses_after_snapshot(spark, larger_folder, store):
    feeds = read_feeds(spark, larger_folder)
    pdf = learning.predict_lapses(feeds, TRAINING_SNAPSHOT, store).toPandas()
    purchases = feeds.purchases.select("customer_id", "date").dropna().toPandas()
    in_snapshot = purchases["date"] <= TRAINING_SNAPSHOT
    in_horizon = ~in_snapshot & (
        purchases["date"] <= TRAINING_SNAPSHOT + dt.timedelta(90)
    )
    last_purchase = purchases[in_snapshot].groupby("customer_id")["date"].max()
    pdf["recency"] = [
        (TRAINING_SNAPSHOT - last_purchase[id_]).days for id_ in pdf["customer_id"]
    ]
    test_pdf = pdf.query("split == 'test'")
    auc = pairwise_auc(test_pdf, "lapsed", "lapse_probability")

    assert len(pdf) == len(last_purchase)
    assert (
        pdf["lapsed"] == ~pdf["customer_id"].isin(purchases["customer_id"][in_horizon])
    ).all()
    assert auc >= pairwise_auc(test_pdf, "lapsed", "recency") - 0.05
    assert abs(test_pdf["lapse_probability"].mean() - test_pdf["lapsed"].mean()) <= 0.08
    assert store.read("lapse_metrics").first().roc_auc == pytest.approx(auc)


def test_clusters_are_compact_converged_and_deterministic(features):
    clusters = cluster_customers(features)
    assert_same_table(cluster_customers(features.repartition(5)), clusters)
    pdf = clusters.join(features, "customer_id").toPandas()
    unscaled = np.column_stack(
        [
            pdf["recency_days"],
            np.log1p(pdf[["frequency", "clv"]]),
            pdf["sentiment_mean"],
        ]
    )
    points = (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0)
    labels = pdf["cluster"].to_numpy() - 1
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert set(labels) == set(range(6))
    assert pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (pdf["distance"] ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    ("distinct_points", "clusters"), [(0, 0), (1, 1), (3, 3), (6, 6), (8, 6)]
)
def test_cluster_count_is_min_of_k_and_distinct_points(
    table, distinct_points, clusters
):
    recencies = [0] * 300 * min(distinct_points, 1) + [
        4**n for n in range(1, distinct_points)
    ]
    customers = table(
        "customer_id string, recency_days int, frequency int, clv double, sentiment_mean double",
        *(
            (str(index), recency, 3, 0.1, 0.1)
            for index, recency in enumerate(recencies)
        ),
    )
    pdf = cluster_customers(customers).join(customers, "customer_id").toPandas()
    assert pdf["cluster"].nunique() == clusters
    assert (pdf.groupby("recency_days")["cluster"].nunique() == 1).all()


@pytest.mark.parametrize("size", [1, 3])
def test_fewer_customers_than_k_yields_singleton_clusters(features, size):
    rows = cluster_customers(features.orderBy("customer_id").limit(size)).collect()
    assert len({row.cluster for row in rows}) == size
    assert [row.distance for row in rows] == [0] * size


@pytest.mark.usefixtures("like_a_cluster")
def test_drift_matches_population_stability_index_over_training_deciles(features):
    shifted = features.withColumn("recency_days", F.col("recency_days") + 45).where(
        "frequency > 1"
    )
    report = {
        row.feature: row for row in compute_feature_drift(features, shifted).collect()
    }
    baseline, current = (
        df.toPandas()[FEATURE_COLUMNS].round(6) for df in (features, shifted)
    )

    for name in FEATURE_COLUMNS:
        ranks = (
            np.searchsorted(np.sort(baseline[name]), pdf[name])
            for pdf in (baseline, current)
        )
        deciles = (np.minimum(rank * 10 // len(baseline), 9) for rank in ranks)
        counts = (np.bincount(decile, minlength=10) for decile in deciles)
        p_base, p_curr = (np.maximum(count / count.sum(), 1e-4) for count in counts)
        expected = (
            baseline[name].mean(),
            current[name].mean(),
            ((p_curr - p_base) * np.log(p_curr / p_base)).sum(),
        )
        assert report[name][1:4] == pytest.approx(expected)
    assert report["recency_days"].verdict == "shifted"
    assert report["ticket_volume"].verdict == "stable"


def test_explanations_sum_to_probability_and_reflect_label_rule(features, small_models):
    duplicates_df = features.withColumn(
        "customer_id", F.concat(F.lit("twin of "), "customer_id")
    )
    customers = features.union(duplicates_df).withColumn("frequency", F.lit(3))
    model = churn.fit(churn.RANDOM_FOREST, customers, small_models.models)
    pdf = explain_forest(model, customers).toPandas()
    contributions, feature_values = (
        pdf.pivot(index="customer_id", columns="feature", values=name)
        for name in ("contribution", "feature_value")
    )
    scored = (
        model.score(customers)
        .toPandas()
        .set_index("customer_id")
        .loc[contributions.index]
    )
    (baseline,) = pdf["baseline"].unique()

    np.testing.assert_array_equal(
        feature_values[FEATURE_COLUMNS], scored[FEATURE_COLUMNS]
    )
    np.testing.assert_allclose(
        baseline + contributions.sum(axis=1), scored["churn_probability"], atol=1e-9
    )
    assert baseline == pytest.approx(scored["churn_probability"].mean(), abs=0.02)
    assert (contributions["frequency"] == 0).all() and contributions.duplicated(
        keep=False
    ).all()
    importance = contributions.abs().sum()
    assert (
        importance[["recency_days", "sentiment_mean", "ticket_volume"]].sum()
        > importance.sum() / 2
    )
    inactive_retained_means = contributions[
        (scored["recency_days"] > 90) & (scored["churned"] == 0)
    ].mean()
    assert (
        inactive_retained_means["recency_days"]
        > 0
        > inactive_retained_means["sentiment_mean"]
    )
