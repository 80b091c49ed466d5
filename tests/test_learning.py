"""Test the models against brute-force reference implementations and holdout data."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.identity import matching
from starlayer.identity.queries import customer_match_weights, learned_customer_matching
from starlayer.identity.scoring import find_likely_matches
from starlayer.identity.spelling import estimate_random_near_miss_rate
from starlayer.learning import queries
from starlayer.learning.categories import suggest_categories
from starlayer.learning.forecast import forecast_demand
from starlayer.learning.quality_rules import suggest_rules
from starlayer.learning.queries import SALES_HOLDOUT_START as CUTOFF
from starlayer.learning.recommendations import PAGE_PLACES, PRIOR_TRANSITIONS
from starlayer.learning.repeat_buyers import score_repeat_buyers
from starlayer.learning.segments import segment_customers
from starlayer.plans.from_extracts import read_order_lines
from starlayer.reports.customers import RFM_MEASURES
from starlayer.session import create_small_dataframe
from tests.support import (
    assert_same_table,
    row_multiset,
    column,
    expected,
    arrow_to_tuples,
)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, medium_extracts):
    result = queries.customer_segments(spark, medium_extracts).toArrow()
    measures = result.drop_columns("segment")
    assert_same_table(
        measures, expected(medium_extracts, "rfm_scores").select(measures.column_names)
    )
    points = np.log1p(
        result.select(RFM_MEASURES).to_pandas().clip(lower=0).to_numpy(float)
    )
    points = (points - points.mean(0)) / points.std(0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == segment].mean(0) for segment in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(2).argmin(1)
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(1)
        return compute_squared_distances(labels).min(1).sum()

    segments = result["segment"].to_numpy()
    assert set(segments) == set(range(5))
    assert (compute_squared_distances(segments).argmin(1) == segments).mean() >= 0.97
    assert compute_squared_distances(segments)[
        range(len(points)), segments
    ].sum() <= 1.1 * min(map(compute_kmeans_inertia, range(10)))


def test_segmentation_recovers_well_separated_clusters_despite_duplicate_points(spark):
    centroids = [
        (1, 1, -5),
        (1, 90, 9_000),
        (900, 90, 9_000),
        (900, 1, 9_000),
        (900, 0, 0),
    ]
    customers = [
        (cluster, days + n % 2, *rest)
        for cluster, (days, *rest) in enumerate(centroids)
        for n in range(20)
    ]
    schema = "kind int, recency_days int, frequency bigint, monetary bigint"
    skewed_df = create_small_dataframe(spark, customers + customers[:1] * 50, schema)
    assignments = set(
        row_multiset(segment_customers(skewed_df).select("kind", "segment"))
    )
    assert (
        sorted(cluster for cluster, _ in assignments)
        == sorted(segment for _, segment in assignments)
        == list(range(5))
    )
    assert column(
        segment_customers(create_small_dataframe(spark, customers[:1] * 3, schema)),
        "segment",
    ) == [0, 0, 0]


def test_similar_but_distinct_customers_leave_no_segment_empty(spark):
    customers = [(700, 1, 1000 + n) for n in range(40)] + [
        (3, 40, 900_000 + n) for n in range(360)
    ]
    schema = "recency_days int, frequency bigint, monetary bigint"
    result_pdf = (
        segment_customers(create_small_dataframe(spark, customers, schema))
        .orderBy("monetary")
        .toPandas()
    )

    def compute_inertia(segments):
        return (
            np.log1p(result_pdf.monetary)
            .groupby(segments)
            .apply(lambda group: len(group) * group.var(ddof=0))
            .sum()
        )

    assert set(result_pdf.segment) == set(range(5))
    assert compute_inertia(result_pdf.segment) <= 1.25 * compute_inertia(
        np.minimum(result_pdf.index // 10, 4)
    )


def test_repeat_buyers_outscore_lapsed_buyers_and_null_or_out_of_window_lines_are_ignored(
    spark,
):
    months = [date(year, month, 15) for year in (2023, 2024) for month in range(1, 13)]
    order_lines = [
        (customer_id, day) for customer_id in range(10) for day in months
    ] * 2 + [(10 + n, months[n]) for n in range(6)]
    order_lines += [
        (None, months[0]),
        (20, None),
        (21, CUTOFF),
        (10, date(2025, 1, 1)),
        (11, date(2024, 12, 31)),
    ]
    scores_df = score_repeat_buyers(
        create_small_dataframe(
            spark, order_lines, "customer_id bigint, order_date date"
        ),
        CUTOFF,
    )
    rows = scores_df.orderBy("customer_id").collect()
    expected_lapsed = [(10 + n, (CUTOFF - months[n]).days, n == 1) for n in range(6)]
    assert [row[:3] for row in rows] == [
        (customer_id, 16, True) for customer_id in range(10)
    ] + expected_lapsed
    assert [round(row.probability) for row in rows] == [1] * 10 + [0] * 6


def test_repeat_buyer_scores_have_high_auc_and_no_data_leakage(spark, medium_extracts):
    scores = queries.repeat_buyer_scores(spark, medium_extracts).toArrow()
    expected_sql = f"""
        SELECT sls_cust_id AS customer_id,
            (DATE '{CUTOFF}' - max(sls_order_dt) FILTER (sls_order_dt < '{CUTOFF}'))::INT AS recency_days,
            bool_or(sls_order_dt BETWEEN '{CUTOFF}' AND '2024-12-31') AS bought_again
        FROM result WHERE sls_cust_id IS NOT NULL GROUP BY ALL HAVING recency_days IS NOT NULL"""
    assert_same_table(
        scores.drop_columns("probability"),
        expected(medium_extracts, "silver_sales", expected_sql),
    )

    scores_pdf = scores.to_pandas().sort_values("customer_id")
    repeat_scores = scores_pdf.probability[scores_pdf.bought_again].to_numpy()
    lapsed_scores = scores_pdf.probability[~scores_pdf.bought_again].to_numpy()
    assert (repeat_scores[:, None] > lapsed_scores).mean() >= 0.8
    assert scores_pdf.probability.mean() == pytest.approx(
        scores_pdf.bought_again.mean(), abs=0.1
    )

    pre_cutoff_scores_df = score_repeat_buyers(
        read_order_lines(spark, medium_extracts).where(F.col("order_date") < CUTOFF),
        CUTOFF,
    )
    assert list(
        pre_cutoff_scores_df.toPandas().sort_values("customer_id").probability
    ) == pytest.approx(list(scores_pdf.probability))


def first_purchases(data_dir):
    """Return each customer's first purchase date per product, as a (pre-cutoff, all-time) pair of mappings."""
    query = "SELECT sls_cust_id, upper(rtrim(sls_prd_key, ' ')), min(sls_order_dt) FROM result GROUP BY ALL"
    purchases = defaultdict(dict)
    for row in arrow_to_tuples(expected(data_dir, "silver_sales", query)):
        if None not in row:
            purchases[row[0]][row[1]] = row[2]
    train_purchases = {
        customer_id: {p: day for p, day in dates.items() if day < CUTOFF}
        for customer_id, dates in purchases.items()
    }
    return {
        customer_id: dates for customer_id, dates in train_purchases.items() if dates
    }, purchases


def offers_by_customer(spark, data_dir):
    recommendations = defaultdict(dict)
    for customer_id, rank, product, score in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommendations[customer_id][product] = score
        assert rank == len(recommendations[customer_id])
    return recommendations


@pytest.mark.parametrize(
    ("extracts", "page"),
    [
        ("small_extracts", PAGE_PLACES),
        ("awkward_extracts", PAGE_PLACES),
        ("small_extracts", 3),
    ],
)
def test_recommendations_are_the_top_scoring_unpurchased_products(
    spark, request, monkeypatch, extracts, page
):
    monkeypatch.setattr("starlayer.learning.recommendations.PAGE_PLACES", page)
    data_dir = request.getfixturevalue(extracts)
    train_purchases, _ = first_purchases(data_dir)
    buyer_counts = Counter(
        product for dates in train_purchases.values() for product in dates
    )
    transitions = defaultdict(Counter)
    anchor_products = {}
    for customer_id, dates in train_purchases.items():
        by_popularity = sorted(
            dates, key=lambda product: (-buyer_counts[product], product)
        )
        baskets = [
            [product for product in by_popularity if dates[product] == day]
            for day in sorted(set(dates.values()))
        ]
        anchor_products[customer_id] = baskets[-1][0]
        for basket, next_basket in pairwise(baskets):
            transitions[basket[0]].update(next_basket)

    recommendations = offers_by_customer(spark, data_dir)
    assert set(recommendations) <= set(train_purchases)
    for customer_id, dates in train_purchases.items():
        transition_counts = transitions[anchor_products[customer_id]]
        scores = {
            product: (
                transition_counts[product]
                + PRIOR_TRANSITIONS * count / buyer_counts.total()
            )
            / (transition_counts.total() + PRIOR_TRANSITIONS)
            for product, count in buyer_counts.items()
            if product not in dates
        }
        assert recommendations[customer_id] == pytest.approx(
            {product: scores[product] for product in recommendations[customer_id]}
        )
        assert list(recommendations[customer_id].values()) == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )


def test_recommendations_are_personalized_with_hit_rate_near_popularity_baseline(
    spark, medium_extracts
):
    train_purchases, all_purchases = first_purchases(medium_extracts)
    ranking = [
        product
        for product, _ in Counter(
            p for dates in train_purchases.values() for p in dates
        ).most_common()
    ]
    baseline = {
        customer_id: [p for p in ranking if p not in dates][:5]
        for customer_id, dates in train_purchases.items()
    }
    recommendations = offers_by_customer(spark, medium_extracts)

    def count_hits(recommended):
        return sum(
            any(
                product in all_purchases[customer_id]
                for product in recommended[customer_id]
            )
            for customer_id in train_purchases
        )

    assert count_hits(recommendations) >= 0.9 * count_hits(baseline)
    assert sum(
        set(recommendations[customer_id]) != set(baseline[customer_id])
        for customer_id in train_purchases
    ) >= 0.3 * len(train_purchases)


def test_category_suggestions_meet_minimum_accuracy_on_holdout_products(
    spark, medium_extracts
):
    suggestions = queries.suggest_product_category(spark, medium_extracts).toArrow()
    holdout_sql = """
        SELECT product_key, product_name, upper(trim(category, ' ')) AS known_category FROM result
        WHERE product_name IS NOT NULL AND (category IS NOT NULL AND product_start_date < '2024-01-01') IS NOT TRUE"""
    assert_same_table(
        suggestions.select([0, 1, 2]),
        expected(medium_extracts, "dim_products", holdout_sql),
    )
    suggestions_pdf = suggestions.to_pandas()
    assert suggestions_pdf.confidence.between(0, 1).all()
    assert (suggestions_pdf.suggested_category == suggestions_pdf.known_category)[
        suggestions_pdf.known_category.notna()
    ].mean() >= 0.55


def test_categories_are_learned_from_older_product_names_case_insensitively(spark):
    train_date = date(2020, 1, 1)
    cutoff_date = date(2024, 1, 1)
    train_rows = [(0, f"Dome Tent {n}", " shelter", train_date) for n in range(5)] + [
        (0, "Steel Pot", "Kitchen ", train_date)
    ] * 3
    holdout_rows = [
        (1, "BLUE POT", None, train_date),
        (2, "blue pot", "Shelter", cutoff_date),
        (3, "Tent", "Boats", None),
    ]
    holdout_rows.append((4, "", None, cutoff_date))

    def collect_suggestions(rows):
        schema = "product_key bigint, product_name string, category string, product_start_date date"
        suggestions_df = suggest_categories(
            create_small_dataframe(
                spark, [*rows, (5, None, None, cutoff_date)], schema
            ),
            trained_before=cutoff_date,
        )
        return (
            suggestions_df.orderBy("product_key")
            .select("suggested_category", "confidence")
            .collect()
        )

    suggestions = collect_suggestions(train_rows + holdout_rows)
    assert [category for category, _ in suggestions] == [
        "KITCHEN",
        "KITCHEN",
        "SHELTER",
        "SHELTER",
    ]
    assert (
        suggestions[0].confidence
        == suggestions[1].confidence
        > suggestions[3].confidence
    )
    assert collect_suggestions(train_rows[:1] + holdout_rows) == [("SHELTER", 1.0)] * 4
    assert collect_suggestions(holdout_rows) == [(None, None)] * 4


def test_forecast_is_close_to_holdout_demand(spark, medium_extracts):
    forecast_pdf = queries.category_demand_forecast(spark, medium_extracts).toPandas()
    actuals_sql = f"""
        SELECT upper(trim(category, ' ')), date_trunc('month', order_date)::DATE, sum(quantity)::BIGINT FROM result
        WHERE category IS NOT NULL AND quantity > 0 AND order_date BETWEEN '{CUTOFF}' AND '2024-12-31' GROUP BY ALL"""
    expected_rows = arrow_to_tuples(
        expected(medium_extracts, "sales_with_dimensions", actuals_sql)
    )
    assert set(forecast_pdf.iloc[:, :3].itertuples(index=False)) == set(expected_rows)
    assert (
        forecast_pdf.forecast_quantity - forecast_pdf.actual_quantity
    ).abs().sum() <= 0.25 * forecast_pdf.actual_quantity.sum()


def test_forecast_captures_seasonality_and_handles_short_histories(spark):
    demand = [
        ("seasonal", step, 300 if step % 12 == 2 else 100) for step in range(-60, 0)
    ]
    demand += [("new", -1, 40), ("new", 0, 9000), ("gone", -30, 500), ("unborn", 1, 7)]
    forecast_df = forecast_demand(
        create_small_dataframe(
            spark, demand, "category string, step int, quantity bigint"
        ),
        CUTOFF,
    )
    by_category = (
        forecast_df.orderBy("forecast_month")
        .toPandas()
        .groupby("category")
        .forecast_quantity.apply(list)
    )
    assert by_category.to_dict() == {
        "seasonal": pytest.approx([100, 100, 300, 100, 100, 100], rel=0.06),
        "new": pytest.approx([40] * 6),
        "gone": pytest.approx([0] * 6, abs=1),
    }


def test_rules_are_inferred_from_loaded_rows_and_validated_on_incoming_rows(spark):
    schema = "code string, size string, shop int, town string, opened int, closed int"

    def make_shops_df(count, code_fn, town_fn):
        rows = [
            (code_fn(n), ["S", "m ", "it's"][n % 3], n % 50, town_fn(n), n, n + 3)
            for n in range(count)
        ]
        return create_small_dataframe(spark, [*rows, (None, "?", 1, "x", 5, 0)], schema)

    loaded_df = make_shops_df(1000, lambda n: f"A.{n}", lambda n: f"T{n % 50}")
    incoming_df = make_shops_df(300, lambda n: f"AB{n}", lambda n: f"T{n}")
    suggestions = {
        row.rule: row
        for row in suggest_rules({"shops": loaded_df}, {"shops": incoming_df}).collect()
    }
    verdicts = {rule: row.verdict for rule, row in suggestions.items()}
    assert verdicts["code IS NOT NULL"] == verdicts["opened <= closed"] == "holds"
    assert verdicts[r"upper(trim(size)) IN ('IT\'S', 'M', 'S')"] == "holds"
    assert verdicts["shop determines town"] == "breaks"
    assert [
        row.verdict
        for row in suggestions.values()
        if (row.kind, row.column_name) == ("format", "code")
    ] == ["breaks"]
    assert not {"closed <= opened", "shop determines size"} & set(suggestions)
    assert suggestions["opened <= closed"][4:8] == (1001, 1, 301, 1)


def test_long_value_lists_are_allowed_and_id_columns_get_no_range_rule(spark):
    codes = [f"C{n % 21}" for n in range(2100)] + ["RARE"] * 4
    tables = {
        "shops": create_small_dataframe(
            spark, enumerate(codes), "shop_id bigint, code string"
        )
    }

    def get_rules_by_kind(**options):
        return {
            row.kind: row.rule for row in suggest_rules(tables, {}, **options).collect()
        }

    default_rules = get_rules_by_kind()
    assert (
        default_rules["value_list"].count("'C") == 21
        and "RARE" not in default_rules["value_list"]
        and "range" not in default_rules
    )
    assert "RARE" in get_rules_by_kind(common_share=0.001)["value_list"]


def test_rules_detect_integer_dates_and_arithmetic_products_and_flag_padding(spark):
    def make_sales_df(start_date, count):
        date_keys = [int(f"{start_date + timedelta(n):%Y%m%d}") for n in range(count)]
        valid_rows = [
            (f"K{n:05}", date_key, n % 7 + 1, n, (n % 7 + 1) * n)
            for n, date_key in enumerate(date_keys)
        ]
        invalid_rows = [
            (" K00001", date_key, 2, 2**31 - 1, 1)
            for date_key in (20230230, 0, -2023011, 2023011, 202301011, None)
        ]
        return create_small_dataframe(
            spark,
            valid_rows + invalid_rows,
            "code string, day int, units int, price int, amount int",
        )

    suggestions = suggest_rules(
        {"sales": make_sales_df(date(2023, 1, 1), 730)},
        {"sales": make_sales_df(date(2024, 9, 1), 200)},
    ).collect()
    rules = {(row.kind, row.column_name): row for row in suggestions}
    # Excluding outliers, the dates span just under two years, so the range adds almost six months on each side.
    assert re.fullmatch(
        r"day BETWEEN 202207\d\d AND 202506\d\d", rules["range", "day"].rule
    )
    assert rules["range", "day"].verdict == "holds"
    assert rules["calendar_day", "day"][4:6] == (735, 5)
    assert rules["product", "amount"][3:6] == ("amount = double(units) * price", 736, 6)
    assert rules["length", "code"][3:6] == (
        "length(trim(code)) BETWEEN 6 AND 6",
        736,
        0,
    )
    assert rules["unpadded", "code"].loaded_violations == 6


@pytest.fixture(scope="module")
def people():
    """Return synthetic profiles. The last 40 duplicate the first 40 under new IDs, half with a last-name typo."""
    rng = random.Random(0)

    def generate_profile():
        birthdate = date(
            1950 + rng.randrange(50), 1 + rng.randrange(12), 1 + rng.randrange(28)
        )
        return [
            f"F{rng.randrange(80)}",
            f"L{rng.randrange(300)}",
            birthdate,
            rng.choice("FM"),
            rng.choice(["A", "B", None]),
        ]

    rows = [generate_profile() for _ in range(400)]
    rows += [
        [row[0], row[1] + "x" * (i % 2), *row[2:]] for i, row in enumerate(rows[:40])
    ]
    return rows


def make_profiles_df(spark, profiles):
    schema = "customer_id bigint, first_name string, last_name string, birthdate date, gender string, country string"
    return create_small_dataframe(
        spark, [(customer_id, *row) for customer_id, row in enumerate(profiles)], schema
    )


def test_agreement_pattern_counts_match_brute_force_pairwise_comparison(spark, people):
    expected_counts = Counter(
        frozenset(
            field
            for field, x, y in zip(matching.MATCH_FIELDS, a, b, strict=True)
            if x == y and x is not None
        )
        for a, b in combinations(people, 2)
    )
    assert (
        +Counter(matching.count_agreement_patterns(make_profiles_df(spark, people)))
        == expected_counts
    )


def test_fitted_model_finds_injected_duplicates(spark, people):
    model = matching.fit_match_model(
        matching.count_agreement_patterns(make_profiles_df(spark, people))
    )
    assert (
        model.weight("birthdate", True)
        > model.weight("first_name", True)
        > model.weight("gender", True)
        > 0
    )
    matched_pairs = {
        row[:2]
        for row in find_likely_matches(
            make_profiles_df(spark, people), model, 0.5
        ).collect()
    }
    duplicate_pairs = {(i, 400 + i) for i in range(40)}
    assert (
        duplicate_pairs <= matched_pairs and len(matched_pairs - duplicate_pairs) <= 1
    )


def test_spelling_weight_is_positive_for_typos_and_negative_for_different_names(
    spark, people
):
    different_name_rows = [
        [row[0], "SOMEONE ELSE", *row[2:]] for row in people[100:103]
    ]
    profiles_df = make_profiles_df(spark, people + different_name_rows)
    matches_df = find_likely_matches(
        profiles_df,
        matching.fit_match_model(matching.count_agreement_patterns(profiles_df)),
        0.001,
    )
    spelling_weights = {row[:2]: row.spelling_weight for row in matches_df.collect()}
    assert {spelling_weights[i, 400 + i] for i in range(0, 40, 2)} == {0}
    assert min(spelling_weights[i, 400 + i] for i in range(1, 40, 2)) > 0
    assert max(spelling_weights[100 + i, 440 + i] for i in range(3)) < 0


def expected_fuzzy_matches(profiles) -> set[tuple]:
    last_names = list({row[1] for row in profiles if row[1]})
    pairs_sql = (
        "FROM unnest($1) AS x(a), unnest($1) AS y(b) WHERE levenshtein(a, b) IN (1, 2)"
    )
    return set(
        arrow_to_tuples(duckdb.sql(pairs_sql, params=[last_names]).to_arrow_table())
    )


def test_random_near_miss_rate_is_estimated_from_all_pairs(spark, people):
    fuzzy_matches = expected_fuzzy_matches(people)
    is_similar = [
        (a[1], b[1]) in fuzzy_matches
        for a, b in combinations(people, 2)
        if a[1] != b[1]
    ]
    assert estimate_random_near_miss_rate(
        make_profiles_df(spark, people)
    ) == pytest.approx((sum(is_similar) + 0.5) / (len(is_similar) + 1))


@pytest.mark.parametrize("min_probability", [0.1, 0.9])
def test_all_likely_pairs_are_returned_even_when_a_non_match_has_a_lower_id(
    spark, people, min_probability
):
    name_variant_rows = [
        [row[0], name, *row[2:]]
        for row in people[50:60]
        for name in ("MILLER", "MILLER", "MILER", "MUELLER")
    ]
    placeholder_rows = [
        ["F1", f"NAME{i}" * 3, date(1900, 1, 1), "F", "A"] for i in range(60)
    ]
    sparse_rows = [
        [None, *people[70][1:]],
        *[[*people[71][:2], None, None, None]] * 2,
        *[["F2", None, None, "F", "A"]] * 2,
    ]
    profiles = people + name_variant_rows + placeholder_rows + sparse_rows
    model = matching.fit_match_model(
        matching.count_agreement_patterns(make_profiles_df(spark, people))
    )
    matches = find_likely_matches(
        make_profiles_df(spark, profiles), model, min_probability
    ).collect()

    fuzzy_matches = expected_fuzzy_matches(profiles)
    near_miss_u = estimate_random_near_miss_rate(make_profiles_df(spark, profiles))
    near_miss_m = near_miss_u * 2 ** next(
        row.spelling_weight for row in matches if row.similar_last_name
    )
    value_counts = [Counter(values) for values in zip(*profiles)]
    expected_matches = {}
    for (left_id, a), (right_id, b) in combinations(enumerate(profiles), 2):
        agrees = [x == y and x is not None for x, y in zip(a, b, strict=True)]
        odds = model.prior_odds * (sum(agrees[:3]) >= 2)
        for i, field in enumerate(matching.MATCH_FIELDS):
            u = (
                value_counts[i][a[i]] / len(profiles)
                if i < 3 and agrees[i]
                else model.u[field]
            )
            odds *= model.m[field] / u if agrees[i] else (1 - model.m[field]) / (1 - u)
        if a[1] and b[1] and not agrees[1]:
            odds *= (
                near_miss_m / near_miss_u
                if (a[1], b[1]) in fuzzy_matches
                else (1 - near_miss_m) / (1 - near_miss_u)
            )
        if odds / (1 + odds) >= min_probability:
            expected_matches[left_id, right_id] = odds / (1 + odds)
    assert len(matches) == len(expected_matches) and {
        row[:2]: row.match_probability for row in matches
    } == pytest.approx(expected_matches)
    assert {(440, 441), (440, 442), (441, 443)} <= set(expected_matches)
    assert not any(480 <= left_id < 540 for left_id, _ in expected_matches)


def test_match_weights_are_consistent_and_model_recalls_rule_based_pairs(
    spark, medium_extracts
):
    weights = {
        row.field: row
        for row in customer_match_weights(spark, medium_extracts).collect()
    }
    assert list(weights) == list(matching.MATCH_FIELDS)
    for _, m, u, agreement_weight, disagreement_weight in weights.values():
        assert 0 < u < m < 1 and (
            2**agreement_weight,
            2**disagreement_weight,
        ) == pytest.approx((m / u, (1 - m) / (1 - u)))
    assert (
        weights["gender"].u == pytest.approx(0.5, abs=0.1)
        and weights["birthdate"].u < 0.001
    )

    model_pairs = {
        row[:2] for row in learned_customer_matching(spark, medium_extracts).collect()
    }
    rule_based_pairs = {
        row[:2]
        for row in arrow_to_tuples(
            expected(medium_extracts, "near_duplicate_customers")
        )
    }
    assert len(rule_based_pairs & model_pairs) >= 0.9 * len(rule_based_pairs) > 0
