"""Test that models outperform naive baselines on held-out data and have no target leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaargraph.models import forecast, listings, propensity, suspicion
from bazaargraph.operators.events import timed_events
from bazaargraph.plans import predictions
from bazaargraph.plans.common_sql import NEIGHBOURS_CTE, STORED_EVENTS_CTE
from bazaargraph.plans.predictions import TRAINING_CUTOFF
from bazaargraph.sources.tables import read_stored_events
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    make_graph,
    collect_rows,
    run_sql,
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def split_user_products_at_cutoff(data_dir):
    """Return two user-to-products mappings: before the training cutoff, and at or after it."""
    query = f"""
        WITH {STORED_EVENTS_CTE} SELECT event_time >= '2025-03-14', user_id, product_id FROM timed
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL"""
    splits = defaultdict(set), defaultdict(set)
    for is_holdout, user, product in collect_rows(run_sql(data_dir, query)):
        splits[is_holdout][user].add(product)
    return splits


def get_validated_recommendations(spark, data_dir):
    """Check that each user gets up to ten unseen products ranked by score, and return them by user."""
    seen_by_user, _ = split_user_products_at_cutoff(data_dir)
    catalog = set().union(*seen_by_user.values())
    rows_by_user = defaultdict(list)
    for row in sorted(predictions.product_recommendations(spark, data_dir).collect()):
        rows_by_user[row.user_id].append(row)
    assert rows_by_user.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        rows, n_expected = rows_by_user[user], min(10, len(catalog - seen))
        assert [row.rank for row in rows] == list(range(1, n_expected + 1))
        assert len({row.product_id for row in rows} & (catalog - seen)) == n_expected
        scores = [row.score for row in rows]
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return {
        user: {row.product_id for row in rows} for user, rows in rows_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    recommended = get_validated_recommendations(spark, medium_dir)
    seen_by_user, holdout_by_user = split_user_products_at_cutoff(medium_dir)
    user_counts = Counter(product for seen in seen_by_user.values() for product in seen)
    ranking = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    hits = baseline_hits = 0
    for user, seen in seen_by_user.items():
        baseline = islice((product for product in ranking if product not in seen), 10)
        hits += not holdout_by_user[user].isdisjoint(recommended[user])
        baseline_hits += not holdout_by_user[user].isdisjoint(baseline)
    assert hits > baseline_hits


def test_recommends_remaining_products_when_few_are_unseen(spark, odd_dir):
    assert len(get_validated_recommendations(spark, odd_dir)) > 20


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    scored = as_pandas(predictions.purchase_propensity(spark, medium_dir))
    ranks = scored["probability"].rank()[scored["bought"]]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert roc_auc >= 0.6
    assert scored["probability"].mean() == pytest.approx(
        scored["bought"].mean(), abs=0.08
    )


def test_propensity_scores_each_first_intent_without_lookahead(spark, odd_dir):
    scored = predictions.purchase_propensity(spark, odd_dir)
    assert_same_rows(
        scored.drop("probability"), run_sql(odd_dir, predictions.FIRST_INTENTS_SQL)
    )

    as_of = TRAINING_CUTOFF + timedelta(days=1, seconds=1)
    past_events = timed_events(read_stored_events(spark, odd_dir)).where(
        F.col("event_time") <= as_of
    )
    assert_same_rows(
        propensity.purchase_propensity(past_events, TRAINING_CUTOFF).drop("bought"),
        scored.where(F.col("intent_time") <= as_of).drop("bought"),
    )


def test_forecast_beats_hourly_mean_baseline(spark, medium_dir):
    forecasts = as_pandas(predictions.activity_forecast(spark, medium_dir))
    query = f"""
        WITH {STORED_EVENTS_CTE}
        SELECT action_type, count(*) / date_diff('hour', min(event_time), TIMESTAMP '2025-03-14')
        FROM timed WHERE event_time < '2025-03-14' GROUP BY ALL"""
    hourly_means = forecasts["action_type"].map(
        dict(collect_rows(run_sql(medium_dir, query)))
    )
    error = (forecasts["forecast"] - forecasts["n_actual"]).abs().sum()
    assert error <= 0.75 * (hourly_means - forecasts["n_actual"]).abs().sum()


def test_forecast_reports_holdout_actuals_without_training_on_them(spark, odd_dir):
    forecasts = predictions.activity_forecast(spark, odd_dir)
    actual_counts = run_sql(odd_dir, predictions.ACTIVE_FORECAST_HOURS_SQL)
    assert_same_rows(forecasts.where("n_actual > 0").drop("forecast"), actual_counts)
    train_events = timed_events(read_stored_events(spark, odd_dir)).where(
        F.col("event_time") < TRAINING_CUTOFF
    )
    train_only_forecasts = forecast.activity_forecast(train_events, TRAINING_CUTOFF)
    assert_same_rows(train_only_forecasts.drop("n_actual"), forecasts.drop("n_actual"))


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, medium_dir):
    users = as_pandas(predictions.user_segments(spark, medium_dir))
    features = np.log1p(users[["n_likes", "n_intents", "n_purchases"]])
    centroids = features.groupby(users["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), users["segment"]]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.25 * len(users) * features.var(ddof=0).sum()


def test_every_user_has_a_segment(spark, odd_dir):
    users = predictions.user_segments(spark, odd_dir).where("segment BETWEEN 0 AND 4")
    assert_same_rows(
        users.drop("segment"), run_sql(odd_dir, predictions.USER_ACTION_COUNTS_SQL)
    )


def test_price_estimates_beat_median_baseline(spark, medium_dir):
    log_prices = np.log(
        as_pandas(predictions.price_estimates(spark, medium_dir).drop("product_id"))
    )
    actual = log_prices["actual_price"]
    error = (log_prices["estimated_price"] - actual).abs().mean()
    assert error <= 0.6 * (actual.median() - actual).abs().mean()


def test_price_estimates_have_no_target_leakage(spark, odd_dir):
    events = read_stored_events(spark, odd_dir)
    estimates = listings.price_estimates(events)
    in_range_df = estimates.where("estimated_price BETWEEN 0.1 AND 5000").drop(
        "estimated_price"
    )
    assert_same_rows(in_range_df, run_sql(odd_dir, predictions.MEDIAN_PRICES_SQL))

    is_target = F.col("product_id") == "p0"
    repriced_events = events.withColumn(
        "price", F.col("price") * F.when(is_target, 50).otherwise(1)
    )
    assert_same_rows(
        listings.price_estimates(repriced_events)
        .where(is_target)
        .select("estimated_price"),
        estimates.where(is_target).select("estimated_price"),
    )


def test_category_predictions_beat_majority_class_baseline(spark, medium_dir):
    products = predictions.category_prediction(spark, medium_dir)
    labelled = as_pandas(products.where("stated_category IS NOT NULL"))
    accuracy = (labelled["stated_category"] == labelled["predicted_category"]).mean()
    assert (
        accuracy >= labelled["stated_category"].value_counts(normalize=True).max() + 0.2
    )


def test_category_predictions_have_no_target_leakage(spark, odd_dir):
    events = read_stored_events(spark, odd_dir)
    products = listings.category_predictions(events).where(
        "predicted_category IS NOT NULL"
    )
    stated = run_sql(odd_dir, predictions.STATED_CATEGORIES_SQL)
    assert_same_rows(products.drop("predicted_category"), stated)
    for product, category in (("p0", "Boats"), ("p7", "toys")):
        is_target = F.col("product_id") == product
        category_col = F.when(is_target, category).otherwise(F.col("product_cat"))
        relabelled_df = listings.category_predictions(
            events.withColumn("product_cat", category_col)
        )
        predicted = products.where(is_target).first().predicted_category
        assert relabelled_df.where(is_target).first() == (product, category, predicted)


@pytest.mark.parametrize(
    "stated, predicted",
    [(["Toys", None], [None, "Toys"]), (["Toys", "", ""], ["", "", ""])],
)
def test_category_is_learned_only_from_other_products(spark, stated, predicted):
    events = [
        event(
            product_id=f"p{n}",
            product_cat=category,
            user_id=None,
            seller_id=None,
            price=None,
        )
        for n, category in enumerate(stated)
    ]
    products = listings.category_predictions(make_events_df(spark, events))
    assert_same_rows(products.drop("product_id"), zip(stated, predicted))


def get_validated_embeddings(spark, data_dir):
    """Check that every vertex has a unit-norm embedding, and return the embeddings by vertex ID."""
    result = predictions.vertex_embeddings(spark, data_dir)
    vertices = run_sql(data_dir, predictions.NEIGHBOUR_COUNTS_SQL)
    assert_same_rows(result.drop("embedding"), vertices)
    vectors = {row.id: np.array(row.embedding) for row in result.collect()}
    for vector in vectors.values():
        assert len(vector) == 32 and np.linalg.norm(vector) == pytest.approx(
            1, abs=0.001
        )
    return vectors


def test_neighbour_embeddings_are_more_similar_than_arbitrary_pairs(spark, medium_dir):
    vectors = get_validated_embeddings(spark, medium_dir)
    links = collect_rows(run_sql(medium_dir, f"WITH {NEIGHBOURS_CTE} FROM links"))
    matrix = np.array(list(vectors.values()))
    all_similarities = np.sort((matrix @ matrix.T)[np.triu_indices(len(matrix), 1)])
    neighbour_similarities = [vectors[a] @ vectors[b] for a, b in links]
    assert (
        np.searchsorted(all_similarities, neighbour_similarities).mean()
        / len(all_similarities)
        >= 0.8
    )


def test_embeddings_cover_disconnected_components_and_edge_case_ids(spark, odd_dir):
    assert {"island", "", "007"} <= get_validated_embeddings(spark, odd_dir).keys()


def test_injected_abusive_accounts_score_above_normal_accounts(spark):
    # Synthetic data: normal shoppers, a bot, a self-dealer, a buying ring and a bait-price seller.
    def make_purchase(hours, user, product, seller):
        fields = {"user_id": user, "product_id": product, "seller_id": seller}
        return event(3600 * hours, action_type="ACHAT", **fields)

    events = [
        make_purchase(n, f"u{n % 30}", f"p{n % 47}", f"s{n % 7}") for n in range(150)
    ]
    events += [event(n, user_id="robot", product_id=f"r{n}") for n in range(120)]
    events += [make_purchase(n, "dealer", "own", "s1") for n in range(2)]
    events += [
        make_purchase(p, f"ring{u}", f"q{p}", "fence")
        for u in range(14)
        for p in range(6)
    ]
    events += [
        event(n, user_id=f"u{n}", seller_id="bait", price=0.5) for n in range(10)
    ]
    events += [event(seller_id="dealer")]
    for bestseller in range(5):
        buyers = [n for n in range(30) if n & 2**bestseller]
        events += [
            make_purchase(200 + bestseller, f"u{n}", f"hit{bestseller}", "s2")
            for n in buyers
        ]
    history = make_graph(
        spark, [], [("dealer", "own", "PROPOSE"), ("u3", "p3", "PROPOSE")]
    )
    accounts = suspicion.suspicious_accounts(
        make_events_df(spark, events), history.edges
    ).collect()

    flagged = {(row.id, row.role): row.reasons for row in accounts if row.score >= 0.4}
    assert flagged == {
        ("robot", "USER"): "bursts,never_buys",
        ("dealer", "USER"): "self_dealing",
        ("dealer", "SELLER"): "self_dealing",
        ("fence", "SELLER"): "buying_ring",
        ("bait", "SELLER"): "bait_prices",
        **{(f"ring{u}", "USER"): "buying_ring" for u in range(14)},
    }
    assert sum(row.score == 0 for row in accounts) == 37


def test_predicted_verdicts_match_holdout_reviews(spark, medium_dir):
    accounts = as_pandas(predictions.predicted_verdicts(spark, medium_dir))
    assert (
        not accounts.duplicated(["id", "type"]).any()
        and accounts["risk"].between(0, 1).all()
    )
    holdout = accounts[accounts["held_out"] & accounts["verdict"].notna()]
    is_correct = holdout["predicted"] == holdout["verdict"]
    assert is_correct.mean() >= 0.9
    assert is_correct[holdout["verdict"] != "clear"].mean() >= 0.8
