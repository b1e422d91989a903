"""Small test cases with hand-calculated expected results. All rows are synthetic."""

import json
from math import log, sqrt

import pytest

from basketloom.plans import baskets, messages, news, purchases, ratings, streams
from basketloom.sources.streams import MessageSource
from basketloom.sources.tables import table_path
from basketloom.streaming import ingest
from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_checks_concurrently,
    write_tables,
)


def assert_query_results(spark, folder, expected_by_query):
    cases = {
        query.__name__: (query, expected)
        for query, expected in expected_by_query.items()
    }
    run_checks_concurrently(
        lambda query, expected: assert_same_rows(query(spark, folder), expected), cases
    )


def test_cosine_norms_include_items_rated_by_only_one_user(spark, tmp_path):
    # The co-rated items give a dot product of 24, and the sums of squares are 549 and 933.
    user1_ratings = [4, 2, *[5] * 21, 2]
    user2_ratings = [4, 4, *[5] * 36, 1]
    rating_rows = [
        (1, item, float(rating), None) for item, rating in enumerate(user1_ratings)
    ]
    rating_rows += [
        (2, item if item < 2 else -item, float(rating), None)
        for item, rating in enumerate(user2_ratings)
    ]
    expected = [(user, 3 - user, 2, 24.0, 0.033533914107330615) for user in (1, 2)]
    assert_same_rows(
        ratings.user_cosine(spark, write_tables(tmp_path, ratings=rating_rows)),
        expected,
    )


def test_capped_neighbors_exclude_oldest_rating_when_item_exceeds_cap(spark, tmp_path):
    rating_rows = [(user, 1, 3.0, at(user)) for user in range(51)] + [
        (0, 2, 4.0, None),
        (50, 2, 4.0, None),
    ]
    neighbors = ratings.top_neighbors_capped(
        spark, write_tables(tmp_path, ratings=rating_rows)
    ).filter("user_id IN (0, 50)")
    expected = [
        (0, 50, 16 / 25, 1),
        (50, 0, 16 / 25, 1),
        *[(50, neighbor_id, 3 / 5, neighbor_id + 1) for neighbor_id in range(1, 5)],
    ]
    assert_same_rows(neighbors, expected)


def test_recommendation_holdout_metrics(spark, tmp_path):
    # User 1's held-out item 3 ranks second, after item 2. No other user rated user 2's held-out item 9.
    rating_rows = [(1, 1, 5.0, at(0)), (1, 3, 5.0, at(1)), (3, 7, 1.0, None)]
    rating_rows += [
        (2, 1, 5.0, at(0)),
        (2, 2, 5.0, at(0)),
        (2, 3, 4.0, at(0)),
        (2, 9, 1.0, at(0)),
    ]
    expected = [
        (strategy, cutoff, 2, 1, 0.5, 0.25)
        for strategy in ("sum", "avg", "max", "min")
        for cutoff in (10, 50)
    ]
    assert_same_rows(
        ratings.recommend_holdout_quality(
            spark, write_tables(tmp_path, ratings=rating_rows)
        ),
        expected,
    )


def test_basket_queries(spark, tmp_path):
    headers = [
        (1, 1, "prior", 1, ""),
        (2, 1, "prior", 2, "6.9"),
        (3, 1, "train", 3, "3"),
        (4, 2, "prior", 1, ""),
    ]
    headers += [(5, 2, "train", 1, "NA"), (6, None, "prior", 1, "")]
    folder = write_tables(
        tmp_path,
        basket_orders=[(*header[:4], 0, 0, header[4]) for header in headers],
        priors=[
            (1, 7, 1, 0),
            (2, 7, 2, 1),
            (2, 7, None, 1),
            (4, 7, 1, 0),
            (4, 8, 2, 0),
            (9, 9, 1, 2),
            (4, None, 3, 0),
        ],
        trains=[(3, 7)],
    )
    violations = {
        ("basket_orders", 6): {
            "null_user": 1,
            "null_gap": 1,
            "repeated_number": 1,
            "no_lines": 2,
        },
        ("priors", 7): {
            "null_product": 1,
            "no_header": 1,
            "repeated_line": 1,
            "bad_reordered": 1,
        },
        ("trains", 1): {"null_product": 0, "no_header": 0, "repeated_line": 0},
    }
    # AUC compares the only positive pair, (1, 7), with the negative pairs (2, 7) and (2, 8).
    auc_by_feature = {
        "u_avg_day_gap": 1.0,
        "u_ord_cnt": 1.0,
        "u_prod_size": 1.0,
        "u_prod_uni_size": 0.0,
        "u_avg_ord_prods": 0.0,
    }
    auc_by_feature |= dict.fromkeys(["prod_sum_rod", "prod_rod_rate", "prod_cnt"], 0.75)
    expected = {
        baskets.product_sales: [(7, 4, 1), (8, 1, 2), (9, 1, 2)],
        baskets.user_product_stats: [
            (1, 7, 3, 2, 1.5, 1.0),
            (2, 7, 1, 1, 1.0, 0.5),
            (2, 8, 1, 1, 2.0, 0.5),
        ],
        baskets.validate_basket_tables: [
            (table, check, violation_count, total)
            for (table, total), counts in violations.items()
            for check, violation_count in counts.items()
        ],
        ratings.recommend_from_baskets: [(1, 8, 1 / sqrt(2), 1)],
        purchases.purchase_feature_auc: [
            (feature, 1, 2, auc) for feature, auc in auc_by_feature.items()
        ],
    }
    assert_query_results(spark, folder, expected)


def test_classification_queries(spark, tmp_path):
    texts = {
        1: "aa aa bb##@@##x",
        2: "bb cc##@@##y",
        5: "aa zz##@@##x",
        10: "cc##@@##x",
        15: "cc##@@##y",
    }
    folder = write_tables(
        tmp_path, news_labeled=texts.items(), news_raw=[(7, "aa, aa!"), (8, None)]
    )

    def build_expected_predictions(aa_likelihoods, cc_likelihoods):
        """Build prediction rows from the likelihoods of aa-only and cc-only documents under classes x and y."""
        aa_scores, cc_scores = [
            (log(max(likelihoods) / 2), max(likelihoods) / sum(likelihoods))
            for likelihoods in (aa_likelihoods, cc_likelihoods)
        ]
        return [
            (5, "x", "x", *aa_scores),
            (10, "x", "y", *cc_scores),
            (15, "y", "y", *cc_scores),
        ]

    rare_idf, common_idf = log(6 / 3), log(6 / 4)
    x_total = 3 * rare_idf + 3
    y_total = rare_idf + common_idf + 3
    expected = {
        news.naive_bayes_predictions: build_expected_predictions(
            (3 / 6, 1 / 5), (1 / 6, 2 / 5)
        ),
        news.classify_news_bernoulli: build_expected_predictions(
            (4 / 27, 1 / 27), (1 / 27, 4 / 27)
        ),
        news.classify_news_tf_idf: build_expected_predictions(
            ((2 * rare_idf + 1) ** rare_idf / x_total**rare_idf, y_total**-rare_idf),
            (
                x_total**-common_idf,
                (common_idf + 1) ** common_idf / y_total**common_idf,
            ),
        ),
        news.classification_confusion: [
            ("x", "x", 1, 0.5),
            ("x", "y", 1, 0.5),
            ("y", "y", 1, 1.0),
        ],
        news.classification_metrics: [
            ("accuracy", 2 / 3),
            ("weighted_precision", 5 / 6),
            ("weighted_recall", 2 / 3),
            ("f1", 2 / 3),
        ],
        # This model is trained on all five documents: the priors are 4/7 and 3/7, and aa has likelihoods 4/10 and 1/7.
        news.label_raw_news: [
            (7, "x", 4 * 0.4**2 / (4 * 0.4**2 + 3 / 7**2)),
            (8, "x", 4 / 7),
        ],
    }
    assert_query_results(spark, folder, expected)


def make_message(offset, sent, received, value):
    return (
        "orders",
        0,
        offset,
        None,
        json.dumps(value) if isinstance(value, dict) else value,
        at(sent),
        at(received),
    )


def test_streaming_queries(spark, tmp_path):
    order = {
        "order_id": 1,
        "user_id": 5,
        "eval_set": "prior",
        "order_number": 1,
        "order_dow": 2,
        "hour": 8,
    }
    folder = write_tables(
        tmp_path,
        basket_orders=[(1, 5, "prior", 1, 2, 8, ""), (2, 5, "prior", 1, None, 8, "")],
        order_messages=[
            make_message(1, -60, 0, order),
            make_message(2, 236, 297, {**order, "hour": "08"}),
            make_message(3, None, 299, {**order, "order_id": 2, "order_dow": None}),
            make_message(4, 0, 0, {"order_id": 3}),
        ],
        text_lines=[(at(1), "a a"), (at(8), "a")],
    )
    expected = {
        messages.reconcile_streamed_orders: [
            ("1", "changed", ["hour"]),
            ("2", "same", []),
            ("3", "new", []),
        ],
        streams.stream_event_time_hour_counts: [
            (at(-300), "8", 1, 0),
            (at(0), "08", 0, 1),
            (at(0), "8", 1, 0),
        ],
        streams.stream_sliding_order_repeats: [
            (at(start), at(start + 300), "1", 2) for start in (-2, 0)
        ],
        streams.stream_sliding_weekday_counts: [
            (at(start), at(start + 300), "2", 2 if start in (-2, 0) else 1)
            for start in range(-298, 298, 2)
        ],
        streams.stream_sliding_word_counts: [
            (at(start), at(start + 10), "a", cnt)
            for start, cnt in zip(range(-8, 10, 2), [2, 2, 2, 2, 3, 1, 1, 1, 1])
        ],
    }
    assert_query_results(spark, folder, expected)


REPAIR_CASES = {
    '{"order_id": 1, "user_id": "é,\\"", "eval_set": "pri': ("1", 'é,"', "cut_json"),
    ' {"user_id": [1, 2], "order_id": 2.50, "x": {"a": 1, "b': (
        "2.50",
        "[1, 2]",
        "cut_json",
    ),
    '{"order_id": 3, "user_id": 4, oops, "user_id": 5, "day"': ("3", "4", "cut_json"),
    '{"order_id": 4, "user_id": 4, "user_id": 5} {"a": 1,': ("4", "4", "cut_json"),
    '5, "u", "prior", 1, 2, [8, 9], 0.0': ("5", "u", "bare_values"),
    '{"order_id": 6, "user_id": 7': None,
    '{"order_id": 6, "user_id": 7, "user_id": null,': None,
    '{, "order_id": 6, "user_id": 7,': None,
    '["order_id": 6, "user_id": 7,': None,
    "6, 7, prior, 1, 2, 8, 0": None,
    "6, null, 0, 1, 2, 8, 0": None,
    "1, 2, 3, 4, 5, 6": None,
    "1, 2, 3, 4, 5, 6, 7, 8": None,
    "1, 2, 3], [4, 5, 6, 7": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("in_warehouse", [True, False])
def test_repairs_corrupt_orders(spark, tmp_path, capsys, in_warehouse):
    payloads = [{"order_id": "wrong", "user_id": "1, 2, 3, 4, 5, 6, 7"}, *REPAIR_CASES]
    folder = write_tables(
        tmp_path,
        order_messages=[
            make_message(offset, 0, 0, payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    table = f"repaired_{in_warehouse}"
    output = None if in_warehouse else str(tmp_path / "output")
    source = MessageSource(table_path(folder, "order_messages"))
    ingest.ingest_orders(
        spark, source, table, str(tmp_path / "checkpoint"), None, output
    )

    expected = [
        (
            (*repaired[:2], False, repaired[2])
            if repaired
            else ("wrong", payload, True, None)
        )
        for payload, repaired in REPAIR_CASES.items()
    ]
    expected.append(("wrong", "1, 2, 3, 4, 5, 6, 7", False, None))
    for _ in range(2):
        ingest.repair_orders(spark, table, output)
        assert collect_sorted_rows(spark.table(table)) == collect_sorted_rows(expected)
    assert "|cut_json|4|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(ValueError, match="cannot append"):
        ingest.ingest_orders(
            spark, source, table, str(tmp_path / "checkpoint"), None, output
        )
