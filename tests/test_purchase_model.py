"""Test fitted models against simple, slow reference solvers that converge to machine precision."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from basketloom.functions.numbers import split_name
from basketloom.jobs import purchase_model as jobs
from basketloom.operators import roc
from basketloom.operators.logistic import fit_logistic
from basketloom.operators.purchase_labels import FEATURES, PAIR_FEATURES
from basketloom.plans import baskets_sql, purchases, purchases_sql
from basketloom.sources.tables import table_path
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    run_sql,
    run_checks_concurrently,
    write_tables,
)

KEY_COLUMNS = ["user_id", "product_id"]


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def pairs(folder):
    return run_sql(purchases_sql.PURCHASE_TRAINING_SET, folder).to_pandas()


def build_design_matrix(pdf, features=FEATURES):
    return np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(float)])


def predict_probabilities(pdf, weights, features=FEATURES):
    return 1 / (1 + np.exp(-build_design_matrix(pdf, features) @ weights))


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def fit_logistic_regression(pdf, features=FEATURES, strength=0.0, l1_share=0.0):
    """Fit logistic regression with Newton's method, solving each step by coordinate descent when regularised."""
    x = build_design_matrix(pdf, features)
    labels = pdf.label.to_numpy()
    mean = np.append(0, x.mean(axis=0)[1:])
    std = np.append(1, x.std(axis=0, ddof=1)[1:])
    x = (x - mean) / std
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probabilities - labels) / len(x)
        hessian = (x.T * probabilities * (1 - probabilities)) @ x / len(x)
        rhs = hessian @ weights - gradient
        if not strength:
            weights = np.linalg.solve(hessian, rhs)
            continue
        for column in list(range(len(weights))) * 200:
            partial_residual = (
                rhs[column]
                - hessian[column] @ weights
                + hessian[column, column] * weights[column]
            )
            l1_penalty, l2_penalty = (
                (strength * l1_share, strength * (1 - l1_share)) if column else (0, 0)
            )
            weights[column] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1_penalty, 0)
                / (hessian[column, column] + l2_penalty)
            )
    weights = weights / std
    weights[0] -= weights @ mean
    return weights


def compute_min_log_loss(pdf):
    return log_loss(pdf.label, predict_probabilities(pdf, fit_logistic_regression(pdf)))


def compute_roc_auc(labels, scores):
    negative_scores = np.sort(np.asarray(scores)[labels == 0])
    positive_scores = np.asarray(scores)[labels == 1]
    num_below, num_at_or_below = [
        np.searchsorted(negative_scores, positive_scores, side)
        for side in ("left", "right")
    ]
    return np.mean(num_below + num_at_or_below) / 2 / len(negative_scores)


def coefficients_to_weights(coefficients_pdf):
    return (
        coefficients_pdf.set_index("feature")
        .coefficient[["intercept", *FEATURES]]
        .to_numpy()
    )


def test_train_and_assess_fits_near_optimal_model_and_reports_metrics(
    spark, folder, pairs, capsys
):
    result = jobs.train_and_assess(
        spark, *[table_path(folder, name) for name in purchases.TABLES]
    )
    scored_pdf = result.predictions.toPandas().merge(
        pairs, on=[*KEY_COLUMNS, "label"], validate="1:1"
    )
    train_pdf = scored_pdf[scored_pdf.split_name == "train"]

    assert len(scored_pdf) == len(pairs)
    weights = coefficients_to_weights(result.coefficients.toPandas())
    assert scored_pdf.probability.to_numpy() == pytest.approx(
        predict_probabilities(scored_pdf, weights)
    )
    assert log_loss(
        train_pdf.label, train_pdf.probability
    ) <= 1.03 * compute_min_log_loss(train_pdf)
    assert result.losses.toPandas().loss.iloc[-1] == pytest.approx(
        log_loss(train_pdf.label, train_pdf.probability)
    )
    auc_by_split = dict(result.roc_areas.select("split_name", "auc").collect())
    points_pdf = result.roc_points.toPandas().sort_values("point_no")
    for split, split_pdf in scored_pdf.groupby("split_name"):
        curve_pdf = points_pdf[points_pdf.split_name == split]
        assert auc_by_split[split] == pytest.approx(
            compute_roc_auc(split_pdf.label, split_pdf.probability)
        )
        assert np.trapezoid(curve_pdf.tpr, curve_pdf.fpr) == pytest.approx(
            auc_by_split[split]
        )
    assert "Area under the ROC curve" in capsys.readouterr().out


def test_coefficients_minimise_log_loss(spark, folder, pairs):
    weights = coefficients_to_weights(
        purchases.purchase_model_coefficients(spark, folder).toPandas()
    )
    assert (
        log_loss(pairs.label, predict_probabilities(pairs, weights))
        <= compute_min_log_loss(pairs) + 1e-5
    )


def test_loss_decreases_monotonically_from_intercept_only_baseline(
    spark, folder, pairs
):
    history_pdf = purchases.purchase_model_loss_history(spark, folder).toPandas()
    assert (
        list(history_pdf.iteration) == list(range(len(history_pdf)))
        and len(history_pdf) <= 11
    )
    assert history_pdf.loss[0] == pytest.approx(
        log_loss(pairs.label, pairs.label.mean())
    )
    assert history_pdf.loss.is_monotonic_decreasing
    assert (
        compute_min_log_loss(pairs)
        <= history_pdf.loss.iloc[-1]
        <= 1.03 * compute_min_log_loss(pairs)
    )


def test_regularised_models_minimise_objective(spark, folder, pairs):
    coefficients_pdf = purchases.purchase_model_elastic_net(spark, folder).toPandas()

    def compute_objective(weights, l1_share):
        scaled_weights = weights[1:] * pairs[FEATURES].std().to_numpy()
        penalty = np.sum(
            l1_share * np.abs(scaled_weights) + (1 - l1_share) * scaled_weights**2 / 2
        )
        return (
            log_loss(pairs.label, predict_probabilities(pairs, weights))
            + 0.01 * penalty
        )

    for name, l1_share in jobs.L1_SHARES.items():
        min_objective = compute_objective(
            fit_logistic_regression(pairs, strength=0.01, l1_share=l1_share), l1_share
        )
        assert compute_objective(
            coefficients_to_weights(coefficients_pdf[coefficients_pdf.penalty == name]),
            l1_share,
        ) == pytest.approx(min_objective, abs=1e-5)


@pytest.mark.parametrize(("penalty", "l1_share"), [(0.0, 0.0), (0.05, 0.5)])
def test_fit_logistic_matches_mllib(spark, penalty, l1_share):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [1, 50, 0.1]
    labels = (x @ [1, -0.02, 0] + rng.logistic(size=len(x)) > 1).astype(int).tolist()
    train_df = make_dataframe(
        spark,
        zip(labels, *x.T.tolist(), [7.0] * len(x)),
        "label int, a double, b double, c double, d double",
    )
    model = fit_logistic(train_df, list("abcd"), penalty=penalty, l1_share=l1_share)
    assembled_df = VectorAssembler(
        inputCols=list("abcd"), outputCol="features"
    ).transform(train_df.coalesce(1))
    expected = LogisticRegression(
        regParam=penalty, elasticNetParam=l1_share, tol=1e-12
    ).fit(assembled_df)
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-4)
    assert list(model.weights.values()) == pytest.approx(
        list(expected.coefficients), abs=1e-4
    )


def test_weights_are_finite_for_separable_data_with_duplicate_feature_and_outlier(
    spark,
):
    values = [*range(20), 10_000]
    train_df = make_dataframe(
        spark,
        [(int(value > 17), value, value) for value in values],
        "label int, a int, copy int",
    ).coalesce(1)
    model = fit_logistic(train_df, ["a", "copy"])
    assert np.isfinite([model.intercept, *model.weights.values()]).all()
    assert (
        model.losses == sorted(model.losses, reverse=True) and model.losses[-1] < 1e-6
    )


def test_feature_sets_are_compared_on_held_out_users(spark, folder, pairs):
    pair_features_pdf = run_sql(baskets_sql.USER_PRODUCT_FEATURES, folder).to_pandas()
    joined_pdf = pairs.merge(pair_features_pdf, on=KEY_COLUMNS).dropna(
        subset=PAIR_FEATURES
    )
    splits = {
        "train": joined_pdf[joined_pdf.user_id % 10 < 7],
        "test": joined_pdf[joined_pdf.user_id % 10 >= 7],
    }
    results = purchases.purchase_model_cross_features(spark, folder).collect()
    assert len(results) == 4
    for feature_set, split, pair_cnt, positive_cnt, auc in results:
        features = FEATURES + (PAIR_FEATURES if feature_set == "cross" else [])
        split_pdf = splits[split]
        expected_scores = predict_probabilities(
            split_pdf, fit_logistic_regression(splits["train"], features), features
        )
        assert (pair_cnt, positive_cnt) == (len(split_pdf), split_pdf.label.sum())
        assert auc == pytest.approx(
            compute_roc_auc(split_pdf.label, expected_scores), abs=0.002
        )


def test_next_basket_ranks_products_for_target_users(spark, folder, pairs):
    target_user_ids = run_sql(
        "SELECT user_id FROM basket_orders WHERE eval_set = 'test'", folder
    )["user_id"].to_pylist()
    is_target = pairs.user_id.isin(target_user_ids)
    ranked_pdf = (
        purchases.predict_next_basket(spark, folder)
        .toPandas()
        .merge(pairs[is_target], on=KEY_COLUMNS, validate="1:1")
    )

    assert len(ranked_pdf) == is_target.sum() > 0
    assert (
        np.abs(
            ranked_pdf.probability
            - predict_probabilities(
                ranked_pdf, fit_logistic_regression(pairs[~is_target])
            )
        ).mean()
        < 0.001
    )
    sorted_pdf = ranked_pdf.assign(key=-ranked_pdf.probability.round(9)).sort_values(
        ["key", "product_id"]
    )
    assert (
        sorted_pdf.groupby("user_id").cumcount() + 1 == sorted_pdf.product_rank
    ).all()


def assert_binned_roc_curve(points, labels, scores, max_points):
    points = points.toPandas().sort_values("point_no")
    threshold_points = points.iloc[1:]
    assert (
        list(points.point_no) == list(range(len(points)))
        and len(threshold_points) <= max_points
    )
    assert (
        np.isnan(points.threshold.iloc[0])
        and (np.diff(threshold_points.threshold) < 0).all()
    )
    assert points[["tpr", "fpr"]].iloc[[0, -1]].to_numpy().tolist() == [[0, 0], [1, 1]]
    for label, rates in ((1, threshold_points.tpr), (0, threshold_points.fpr)):
        assert list(rates) == pytest.approx(
            [
                np.mean(scores[labels == label] >= threshold)
                for threshold in threshold_points.threshold
            ]
        )
    assert np.trapezoid(points.tpr, points.fpr) == pytest.approx(
        compute_roc_auc(labels, scores), abs=2.5 / max_points
    )


def test_binned_roc_approximates_exact_curve(spark, folder, pairs):
    scores = (pairs.prod_rod_rate / pairs.u_prod_uni_size).to_numpy()
    assert_binned_roc_curve(
        purchases.purchase_roc_binned(spark, folder),
        pairs.label.to_numpy(),
        scores,
        1000,
    )


def test_binned_roc_handles_class_imbalance_and_tied_scores(spark):
    rng = np.random.default_rng(1)
    labels = (np.arange(20_000) < 60).astype(int)
    scores = np.where(rng.random(len(labels)) < 0.4, -0.25, rng.normal(3 * labels, 1))
    scored_df = make_dataframe(
        spark, zip(labels.tolist(), scores.tolist()), "label int, score double"
    )
    assert_binned_roc_curve(roc.binned_roc_points(scored_df, 100), labels, scores, 100)


def test_split_ratio_holds_within_labels_and_products(spark, data_dir):
    split_df = purchases.split_purchase_pairs(spark, data_dir)
    assert_same_rows(
        split_df.drop("split_name"), run_sql(purchases_sql.LABEL_PAIRS, data_dir)
    )
    pairs_pdf = split_df.toPandas()
    top_product_pdf = pairs_pdf[pairs_pdf.product_id == pairs_pdf.product_id.mode()[0]]
    for subset in (
        pairs_pdf,
        pairs_pdf[pairs_pdf.label == 0],
        pairs_pdf[pairs_pdf.label == 1],
        top_product_pdf,
    ):
        assert abs(
            (subset.split_name == "train").sum() - 0.7 * len(subset)
        ) <= 4 * np.sqrt(0.21 * len(subset))


def test_split_assignment_is_stable_as_data_grows_but_varies_by_seed(spark):
    def assign_splits(num_rows, num_partitions, seed):
        return dict(
            spark.range(0, num_rows, 1, num_partitions)
            .select("id", split_name(["id"], 0.7, seed))
            .collect()
        )

    assert assign_splits(100, 1, 5).items() <= assign_splits(300, 7, 5).items()
    assert assign_splits(100, 1, 5) != assign_splits(100, 1, 6)


def test_model_queries_return_no_rows_without_positive_labels(spark, tmp_path):
    folder = write_tables(tmp_path, **{**make_edge_case_rows(), "trains": []})
    queries = [
        purchases.purchase_model,
        purchases.purchase_model_auc,
        purchases.purchase_model_coefficients,
        purchases.purchase_model_loss_history,
        purchases.purchase_model_elastic_net,
        purchases.purchase_model_cross_features,
        purchases.predict_next_basket,
        purchases.purchase_roc_curve,
        purchases.purchase_roc_binned,
    ]
    row_counts = run_checks_concurrently(
        lambda query: query(spark, folder).count(),
        {query.__name__: (query,) for query in queries},
    )
    assert set(row_counts.values()) == {0}


def test_next_basket_training_does_not_recompute_joins_per_iteration(
    unbroadcast, odd_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        jobs,
        "fit_logistic",
        lambda train_df, _: plans.append(get_physical_plan(train_df)),
    )
    jobs.predict_next_basket(
        unbroadcast,
        *[table_path(odd_dir, name) for name in purchases.TABLES],
        str(tmp_path),
    )
    (plan,) = plans
    assert "Join" not in plan and "Exchange" not in plan
