"""Test the models against held-out trips, reference solutions and injected effects."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests.builders import make_fact_df, make_trip, values
from tests.comparison import assert_same_rows, select, to_pandas
from tripmill.learning import queries
from tripmill.learning.demand import forecast_demand
from tripmill.learning.durations import predict_durations, train_duration_model
from tripmill.learning.phases import demand_phases
from tripmill.learning.surcharge import surcharge_effect
from tripmill.learning.tariff import fit_tariff
from tripmill.learning.tips import predict_tips, train_tip_model
from tripmill.learning.unusual_trips import rank_unusual_trips
from tripmill.learning.zone_profiles import cluster_zones
from tripmill.operators.rows import union_all
from tripmill.period import Period
from tripmill.plans.facts import fact_trips, read_fact
from tripmill.plans.staging import meter_records, stage_records
from tripmill.schemas import TAXI_SERVICES
from tripmill.sinks.scratch import materialize
from tripmill.sources.dataset import read_table, read_zones

PLAUSIBLE_TRIP_FILTER = (
    "seconds > 0 AND seconds <= 21600 AND trip_distance > 0 AND trip_distance <= 200"
)


@pytest.fixture(scope="module")
def fact(spark, medium_dataset):
    return materialize(read_fact(spark, medium_dataset))


def test_tariff_matches_least_squares_fit(spark, dataset):
    trips = select(
        dataset,
        "period_trips",
        f"""SELECT service_type, date_trunc('quarter', pickup_date)::DATE AS quarter,
                   1 AS flag_drop, trip_distance::DOUBLE AS miles, seconds / 60 AS minutes,
                   fare_amount::DOUBLE AS fare
            FROM rows WHERE {PLAUSIBLE_TRIP_FILTER} AND ratecodeid = 1 AND fare > 0 AND fare <= 1000""",
    )
    expected = {}
    for group_key, group in trips.groupby(["service_type", "quarter"]):
        if len(group) >= 20:
            features = group[["flag_drop", "miles", "minutes"]]
            coefficients, (rss,), *_ = np.linalg.lstsq(features, group.fare)
            expected[group_key] = pytest.approx(
                (len(group), *coefficients, (rss / len(group)) ** 0.5)
            )
    fits = queries.fit_fare_tariff(spark, dataset).collect()
    assert {row[:2]: row[2:] for row in fits} == expected


@pytest.mark.parametrize("miles", [lambda minutes: minutes / 10, lambda minutes: 0.1])
def test_tariff_is_null_when_features_are_collinear(spark, miles):
    trips = [
        make_trip(
            f"2019-05-05 08:{n:02}",
            n,
            ratecodeid=1,
            trip_distance=miles(n),
            fare_amount=3.0 + n,
        )
        for n in range(1, 31)
    ]
    fit = fit_tariff(make_fact_df(spark, trips))
    assert values(fit, *fit.columns[2:]) == [(30, None, None, None, None)]


def test_duration_model_beats_median_baseline(spark, medium_dataset):
    trips = select(
        medium_dataset, "period_trips", f"FROM rows WHERE {PLAUSIBLE_TRIP_FILTER}"
    )
    is_holdout = trips.pickup_datetime >= "2020-10-01"
    result = to_pandas(queries.predict_trip_duration(spark, medium_dataset))
    holdout = trips[is_holdout]
    expected = sorted(zip(holdout.tripid, holdout.seconds))
    assert sorted(zip(result.tripid, result.actual_seconds)) == expected
    mae = (result.predicted_seconds - result.actual_seconds).abs().mean(skipna=False)
    assert (
        mae
        <= 0.45
        * (trips.seconds[~is_holdout].median() - result.actual_seconds).abs().mean()
    )


def test_tip_model_meets_auc_threshold(spark, medium_dataset):
    expected = select(
        medium_dataset,
        "period_trips",
        """SELECT tripid, 5 * tip_amount >= fare_amount FROM rows WHERE pickup_date >= '2020-10-01'
           AND payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL""",
    )
    result = to_pandas(queries.predict_generous_tip(spark, medium_dataset))
    assert sorted(zip(result.tripid, result.is_generous)) == sorted(
        map(tuple, expected.values)
    )
    assert result.probability.between(0, 1).all()
    n_positive = result.is_generous.sum()
    n_negative = (~result.is_generous).sum()
    u_statistic = (
        result.probability.rank()[result.is_generous].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.65


@pytest.mark.parametrize(
    ("train", "predict", "prediction", "answer"),
    [
        (
            train_tip_model,
            predict_tips,
            "probability",
            {"tip_amount": "0", "total_amount": "0"},
        ),
        (
            train_duration_model,
            predict_durations,
            "predicted_seconds",
            {"dropoff_datetime": "pickup_datetime + INTERVAL 1 MINUTE"},
        ),
    ],
)
def test_saved_model_scores_unseen_categories_without_target_leakage(
    fact, tmp_path, train, predict, prediction, answer
):
    model_path = str(tmp_path / "model")
    train(fact.where("pickup_datetime < '2019-03-01'"), model_path)
    unseen_df = fact.where(
        "dropoff_datetime - pickup_datetime = INTERVAL 10 MINUTE OR tripid < '01'"
    )
    unseen_df = unseen_df.withColumns(
        {"pickup_locationid": lit(-5), "ratecodeid": lit(None) + 0}
    )
    scored_df = predict(unseen_df, model_path).select(
        "service_type", "tripid", prediction
    )
    assert all(0 < value < float("inf") for value in values(scored_df, prediction))
    relabeled_df = unseen_df.withColumns(
        {name: expr(value) for name, value in answer.items()}
    )
    rescored_df = predict(relabeled_df, model_path).join(
        scored_df, ["service_type", "tripid"], "left_semi"
    )
    assert_same_rows(rescored_df.select(*scored_df.columns), scored_df)


def test_training_raises_on_empty_input(fact, tmp_path):
    with pytest.raises(ValueError, match="no trips"):
        train_tip_model(fact.limit(0), str(tmp_path / "model"))


def test_borough_model_beats_majority_class_baseline(spark, medium_dataset):
    trips = select(
        medium_dataset,
        "known_zones",
        "FROM fhv_tripdata LEFT JOIN rows ON locationid = pulocationid",
    )
    train_labels = trips.borough[trips.source_month < date(2020, 10, 1)].dropna()
    result = to_pandas(queries.infer_fhv_pickup_borough(spark, medium_dataset))
    assert len(result) == len(trips) - len(train_labels)
    assert result.predicted_borough.isin(train_labels).all()
    holdout = result.dropna(subset="actual_borough")
    accuracy = (holdout.predicted_borough == holdout.actual_borough).mean()
    assert accuracy >= (holdout.actual_borough == train_labels.mode()[0]).mean() + 0.3


@pytest.mark.parametrize("size", ["small_dataset", "large_dataset"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    pickups = select(
        data_dir, "period_trips", "SELECT pickup_locationid, pickup_date FROM rows"
    )
    counts = pickups.value_counts().to_dict()
    forecast_start = date(2020, 12, 4)
    result = to_pandas(queries.forecast_zone_demand(spark, data_dir))
    keys = list(zip(result.pickup_locationid, result.pickup_date))
    active_zones = pickups.pickup_locationid[
        pickups.pickup_date < forecast_start
    ].unique()
    assert sorted(keys) == [
        (z, forecast_start + timedelta(n))
        for z in sorted(active_zones)
        for n in range(28)
    ]
    assert list(result.actual_trips) == [counts.get(key, 0) for key in keys]
    assert (result.forecast_trips >= 0).all()
    last_week_keys = [
        (zone, forecast_start + timedelta((day - forecast_start).days % 7 - 7))
        for zone, day in keys
    ]
    naive_forecast = [counts.get(key, 0) for key in last_week_keys]
    error = np.linalg.norm(result.forecast_trips - result.actual_trips)
    assert error < np.linalg.norm(naive_forecast - result.actual_trips)


@pytest.fixture
def daily(spark):
    """Return 24 weeks of daily pickups for one zone, rising linearly and tripled on Saturdays."""
    return spark.range(168).selectExpr(
        "1L AS pickup_locationid",
        "date_add(DATE '2019-01-07', int(id)) AS pickup_date",
        "(1000 + 2 * id) * if(id % 7 = 5, 3, 1) AS trips",
    )


def test_forecast_is_robust_to_single_day_outlier(daily):
    outlier_df = daily.where("pickup_date = '2019-02-06'").selectExpr(
        "2L", "pickup_date", "1000000L"
    )
    forecast = forecast_demand(
        daily.union(outlier_df), Period(date(2019, 1, 7), date(2019, 5, 27))
    )
    result = to_pandas(forecast.where("pickup_locationid = 1"))
    np.testing.assert_allclose(result.forecast_trips, result.actual_trips, rtol=0.15)


def test_forecast_adapts_to_level_shift(spark):
    daily = spark.range(731).selectExpr(
        "1L AS pickup_locationid",
        "date_add(DATE '2019-01-01', int(id)) AS pickup_date",
        "if(id < 503, 1000L, 6000L) AS trips",
    )
    result = to_pandas(
        forecast_demand(daily, Period(date(2019, 1, 1), date(2020, 12, 4)))
    )
    np.testing.assert_allclose(result.forecast_trips, 6000, rtol=0.03)


def test_phase_change_points_minimize_squared_error(spark):
    counts = np.random.default_rng(0).poisson(
        np.repeat([0, 6, 1, 9, 3], [5, 6, 2, 5, 6])
    )
    period = Period(date(2019, 1, 1), date(2019, 1, 25))
    trips = [
        make_trip(f"{day} 10:{n:02}")
        for day, k in zip(period.days(), counts)
        for n in range(k)
    ]
    result = to_pandas(
        demand_phases(make_fact_df(spark, trips), period, min_days=4).sort("phase")
    )

    def compute_sse(change_points):
        segments = np.split(counts, change_points)
        return sum(
            segment.var() * len(segment) if len(segment) >= 4 else np.inf
            for segment in segments
        )

    change_points = [day.day - 1 for day in result.first_day[1:]]
    assert compute_sse(change_points) == pytest.approx(
        min(map(compute_sse, itertools.combinations(range(1, 24), 3)))
    )
    assert [day.day for day in result.last_day] == [*change_points, 24]
    assert list(result.trips_per_day) == [
        segment.mean() for segment in np.split(counts, change_points)
    ]
    assert result.relative_level.isna().all()


def test_phases_detect_spring_2020_demand_drop_in_busiest_zone(spark, medium_dataset):
    result = to_pandas(queries.zone_demand_phases(spark, medium_dataset))
    zone_totals = select(
        medium_dataset, "period_trips"
    ).pickup_locationid.value_counts()
    assert (
        result.groupby("pickup_locationid").trips.sum().to_dict()
        == zone_totals.to_dict()
    )
    busiest_zone_phases = result[result.pickup_locationid == zone_totals.idxmax()]
    lowest_phase = busiest_zone_phases.loc[busiest_zone_phases.relative_level.idxmin()]
    assert (
        date(2020, 3, 1) < lowest_phase.first_day < date(2020, 4, 15)
        and lowest_phase.relative_level < 0.5
    )


def test_forecast_captures_trend_and_weekly_seasonality_without_lookahead(daily):
    history = Period(date(2019, 1, 7), date(2019, 5, 27))
    result = to_pandas(forecast_demand(daily, history).sort("pickup_date"))
    np.testing.assert_allclose(result.forecast_trips, result.actual_trips, rtol=0.02)
    history_only_forecast = forecast_demand(
        daily.where(history.contains("pickup_date")), history
    )
    history_only_result = to_pandas(history_only_forecast.sort("pickup_date"))
    np.testing.assert_allclose(
        history_only_result.forecast_trips, result.forecast_trips
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, dataset):
    trips = select(dataset, "period_trips")
    hourly_counts = pd.crosstab(trips.pickup_locationid, trips.pickup_datetime.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)

    result = to_pandas(
        queries.cluster_zone_profiles(spark, dataset).sort("pickup_locationid")
    )
    assert list(result.pickup_locationid) == list(hourly_counts.index)
    assert list(result.trips) == list(hourly_counts.sum(axis=1))
    assert list(result.peak_hour) == list(hourly_counts.idxmax(axis=1))
    min_zone_ids = result.groupby("cluster_id").pickup_locationid.min()
    assert len(min_zone_ids) == 4 and list(min_zone_ids) == list(min_zone_ids.index)

    centroids = profiles.groupby(result.cluster_id.to_numpy()).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index[distances.argmin(axis=1)]) == list(result.cluster_id)
    np.testing.assert_allclose(
        result.centre_distance, distances.min(axis=1), atol=1e-12
    )


def test_identical_profiles_share_a_cluster_even_if_fewer_than_k_remain(spark):
    trips = [
        make_trip(f"2019-05-0{zone} {hour:02}:00", pulocationid=zone)
        for zone, hour in [(1, 8), (2, 23), (3, 8), (4, 23), (5, 8)]
    ]
    result = cluster_zones(make_fact_df(spark, trips), min_trips=1)
    cluster_by_zone = dict(values(result, "pickup_locationid", "cluster_id"))
    assert cluster_by_zone == {1: 1, 2: 2, 3: 1, 4: 2, 5: 1}


@pytest.mark.parametrize(
    ("fault", "reason"),
    [
        (
            {name: f"{name} + 900" for name in ("fare_amount", "total_amount")},
            "fare_for_distance",
        ),
        (
            {"dropoff_datetime": "dropoff_datetime + INTERVAL 9 DAY"},
            "time_for_distance",
        ),
        ({"total_amount": "total_amount + 400"}, "total_for_charges"),
    ],
)
def test_injected_anomalies_rank_near_top_with_expected_reason(fact, fault, reason):
    # Inject synthetic anomalies into about 1 in 4,000 trips.
    is_injected = "tripid < '001'"
    overrides = {
        name: expr(f"if({is_injected}, {value}, {name})")
        for name, value in fault.items()
    }
    ranked_df = rank_unusual_trips(fact.withColumns(overrides))
    result = to_pandas(ranked_df)
    injected = to_pandas(ranked_df.where(is_injected))
    assert len(result) == fact.count()
    scores = result.groupby("service_type").score
    assert list(result.review_rank) == list(scores.rank(method="min", ascending=False))
    assert set(injected.main_reason) == {reason}
    assert (
        injected.review_rank / injected.service_type.map(scores.size())
    ).median() <= 0.05


def test_distance_outliers_rank_in_top_one_percent(fact):
    # Inject synthetic outliers in addition to those already in the data.
    distance = expr(
        "if(tripid < '001', 300 + 1000 * abs(trip_distance), trip_distance)"
    )
    result = to_pandas(rank_unusual_trips(fact.withColumn("trip_distance", distance)))
    relative_ranks = result.review_rank / result.service_type.map(
        result.service_type.value_counts()
    )
    outlier_ranks = relative_ranks[result.trip_distance.astype(float) > 200]
    assert len(outlier_ranks) > 5 and outlier_ranks.max() <= 0.01


def test_surcharge_query_reports_effects_and_passes_placebo_check(spark, large_dataset):
    effects = queries.estimate_surcharge_effect(spark, large_dataset).collect()
    assert sorted(row.outcome for row in effects) == ["card_tip_rate", "log_pickups"]
    for row in effects:
        assert row.lower_95 < row.effect < row.upper_95
        assert abs(row.placebo_effect) < 3 * row.placebo_error


def test_surcharge_effect_detects_known_shift_at_start_of_2019(spark, large_dataset):
    records_df = union_all(
        meter_records(
            read_table(spark, large_dataset, f"{service.name}_{table_suffix}"), service
        )
        for service in TAXI_SERVICES
        for table_suffix in ("history", "tripdata")
    )
    fact = fact_trips(stage_records(records_df), read_zones(spark, large_dataset))
    effects = {
        row.outcome: row
        for row in surcharge_effect(fact, date(2019, 1, 1), 48).collect()
    }
    # Some trips from control zones end in treated zones, which biases the estimates towards zero.
    for outcome, true_effect in {
        "log_pickups": np.log(0.85),
        "card_tip_rate": -0.02,
    }.items():
        assert 1.2 * true_effect < effects[outcome].effect < 0.6 * true_effect
        assert abs(effects[outcome].placebo_effect) < 3 * effects[outcome].placebo_error


def test_surcharge_effect_recovers_injected_drop_despite_common_trend(spark):
    # In all zones, demand rises by 25% and the tip rate by 2 percentage points.
    # Treated zones also lose 20% of demand and 3 percentage points of tip rate.
    trips = (
        spark.range(0, 200_000, numPartitions=4)
        .selectExpr(
            "id % 40 AS pickup_locationid",
            "TIMESTAMP_NTZ '2019-01-04' + INTERVAL 56 DAY * rand(1) AS pickup_datetime",
            "pickup_datetime >= TIMESTAMP_NTZ '2019-02-01' AS later",
            "later AND pickup_locationid < 15 AS charged",
            "1 AS payment_type",
            "10 AS fare_amount",
            "1 + rand(20) + if(later, 0.2, 0) - if(charged, 0.3, 0) AS tip_amount",
            "if(charged, 2.5, 0) AS congestion_surcharge",
        )
        .where("rand(300) < if(later, 1, 0.8) * if(charged, 0.8, 1)")
    )
    effects = {row.outcome: row for row in surcharge_effect(trips).collect()}
    for outcome, true_effect in {
        "log_pickups": np.log(0.8),
        "card_tip_rate": -0.03,
    }.items():
        estimate = effects[outcome]
        assert (estimate.covered_zones, estimate.comparison_zones) == (15, 25)
        assert abs(estimate.effect - true_effect) < 3 * estimate.standard_error
        assert estimate.lower_95 < estimate.effect < estimate.upper_95 < 0
        assert abs(estimate.placebo_effect) < 3 * estimate.placebo_error

    for single_zone_estimate in surcharge_effect(
        trips.where("pickup_locationid >= 14")
    ).collect():
        assert single_zone_estimate.covered_zones == 1
        assert (
            single_zone_estimate.standard_error
            > 2 * effects[single_zone_estimate.outcome].standard_error
        )
