"""Test that sketch and sample estimates stay within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import ceil, expr

from tests.builders import values
from tests.comparison import assert_same_rows, select, to_pandas
from tripmill.estimates import queries
from tripmill.operators.sampling import stratified_sample


def test_approx_quantiles_are_within_rank_error(spark, dataset):
    fact = select(dataset, "fact_trips")
    trips_by_market = dict(list(fact.groupby(["service_type", "pickup_borough"])))
    estimates = queries.approx_trip_quantiles(spark, dataset).collect()
    assert len(estimates) == len(trips_by_market) * 9
    for row in estimates:
        column = trips_by_market[row.service_type, row.pickup_borough][row.measure]
        sorted_values = np.sort(column.dropna().astype(float))
        ranks = np.flatnonzero(sorted_values == row.estimate) + 1
        assert row.value_count == len(sorted_values)
        assert (
            np.abs(ranks - row.percent * len(sorted_values) / 100).min()
            <= 0.002 * len(sorted_values) + 1
        )


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, dataset
):
    exact = select(
        dataset,
        "meter_records",
        """SELECT service_type, period, count(*) AS row_count,
                  count(DISTINCT vendorid || '/' || pickup_datetime) AS distinct_keys,
                  count(DISTINCT pulocationid || '/' || dolocationid) AS distinct_routes
           FROM rows, unnest([strftime(source_month, '%Y-%m'), strftime(source_month, '%Y'), 'all'])
                AS periods(period)
           GROUP BY ALL ORDER BY ALL""",
    )
    estimates = to_pandas(
        queries.approx_distinct_counts(spark, dataset).sort("service_type", "period")
    )
    exact_columns = ["service_type", "period", "row_count"]
    assert estimates[exact_columns].equals(exact[exact_columns])
    for name in ("distinct_keys", "distinct_routes"):
        assert (
            (estimates[name] - exact[name]).abs() <= np.maximum(0.05 * exact[name], 3)
        ).all()


def test_sampled_revenue_is_within_four_standard_errors(spark, dataset):
    exact = select(
        dataset,
        "period_trips",
        """SELECT service_type, pickup_month, count(*) AS size,
                  sum(total_amount)::DOUBLE AS revenue,
                  stddev(total_amount) AS deviation
           FROM rows WHERE total_amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = to_pandas(queries.sampled_revenue_estimate(spark, dataset))
    assert len(estimates) == len(exact)
    for row in estimates.merge(exact).itertuples():
        sample_size = min(row.size, max(100, math.ceil(row.size / 100)))
        assert (row.trips, row.sample_size) == (row.size, sample_size)
        if sample_size == row.size:
            assert (row.estimated_revenue, row.standard_error) == (
                pytest.approx(row.revenue),
                0,
            )
        else:
            standard_error = (
                row.size
                * row.deviation
                * math.sqrt((1 - sample_size / row.size) / sample_size)
            )
            assert abs(row.estimated_revenue - row.revenue) <= 4 * standard_error
            assert row.standard_error > 0


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    def draw_sample(df, seed=0):
        return stratified_sample(
            df, ["stratum"], ["id"], lambda size: ceil(size / 10), seed
        )

    df = spark.range(30_005).selectExpr("id", "if(id < 30000, 'hot', NULL) AS stratum")
    sample = draw_sample(df)
    stratum_sizes = values(sample.groupBy("stratum").count(), "stratum", "count")
    assert stratum_sizes == [("hot", 3000), (None, 1)]
    bucket_counts = (
        sample.where("stratum = 'hot'").groupBy(expr("id DIV 10000")).count()
    )
    assert values(bucket_counts, "count") == pytest.approx([1000] * 3, abs=100)
    assert_same_rows(draw_sample(df.repartition(5)), sample)
    assert values(draw_sample(df, seed=1), "id") != values(sample, "id")
