"""Tests for the history dashboard: distributions, maps and approximate aggregates for very large tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from hazeline.operators import distributions, rankings, sketches, spatial
from hazeline.plans import history as queries
from hazeline.sources.tables import read_table
from tests.builders import history
from tests.support import collect_by_key, collect_records, run_duckdb_query


@pytest.mark.parametrize("highest", [True, False])
def test_ranking_breaks_ties_by_ascending_code_point(spark, highest):
    countries = ["\U0001f327", "～", "a", "Z", None]
    tied_df = history(
        spark, [{"country": country, "uv_index": 1} for country in countries]
    )
    ranking_df = rankings.top_keys_by_mean(
        tied_df, "country", "uv_index", 3, highest=highest
    )
    assert collect_by_key(ranking_df, "rank_no", "country") == {1: "Z", 2: "a", 3: "～"}


@pytest.mark.parametrize(
    ("speeds", "counts"),
    [
        ([0, 1, 4, math.nan], {0: 1, 1: 1, 2: 0, 3: 1}),
        ([7, 7], {0: 2}),
        ([None, math.inf], {}),
    ],
)
def test_histogram_bins(spark, speeds, counts):
    histogram_df = distributions.histogram(
        history(spark, [{"wind_kph": speed} for speed in speeds]), "wind_kph", 4
    )
    assert collect_by_key(histogram_df, "bin_no", "readings") == counts


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    readings_df = history(
        spark,
        [{"country": "A", "uv_index": value} for value in (-0.1, 0.3, 0.4, 0.5, 0.8)],
    )
    box_plots_df = distributions.box_plots(
        readings_df, "country", "uv_index", ["A", "B"]
    )
    actual = collect_by_key(
        box_plots_df,
        "country",
        "readings",
        "median",
        "whisker_low",
        "whisker_high",
        "outliers",
    )
    assert actual == {"A": (5, 0.4, 0.3, 0.8, 1), "B": (0, None, None, None, 0)}


def test_heat_surface_matches_sum_of_gaussian_kernels(spark):
    points = [(10.5, 179.5, 30.0), (12.5, -178.5, -10.0), (12.5, -178.5, 4.0)]
    readings_df = history(
        spark,
        [
            dict(zip(("latitude", "longitude", "temperature_celsius"), point))
            for point in points
        ],
    )
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    expected = defaultdict(float)
    for latitude, longitude, temperature in points:
        for lat_offset in kernel:
            for lon_offset in kernel:
                weight = (
                    kernel[lat_offset] * kernel[lon_offset] / sum(kernel.values()) ** 2
                )
                expected[
                    latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180
                ] += (weight * temperature)

    surface = collect_records(spatial.heat_surface(readings_df, bandwidth_degrees=1))
    assert {
        (cell["latitude"], cell["longitude"]): cell["heat"] for cell in surface
    } == pytest.approx(dict(expected))


def test_heat_surface_preserves_total_density_at_poles(spark):
    polar_rows = [
        {"latitude": latitude, "longitude": 180, "temperature_celsius": -20}
        for latitude in (90, -90, 88)
    ]
    surface = collect_records(spatial.heat_surface(history(spark, polar_rows)))
    assert sum(cell["density"] for cell in surface) == pytest.approx(3)
    assert [cell["avg_temp"] for cell in surface] == pytest.approx([-20] * len(surface))
    assert all(
        abs(cell["latitude"]) < 90 and abs(cell["longitude"]) < 180 for cell in surface
    )


def test_heat_surface_totals_match_density_grid(spark, small_dir):
    surface_totals = (
        queries.temperature_heat_surface(spark, small_dir)
        .agg(F.sum("density"), F.sum("heat"))
        .first()
    )
    grid_totals = (
        queries.temperature_density_grid(spark, small_dir)
        .agg(F.sum("readings"), F.sum("sum_temp"))
        .first()
    )
    assert tuple(surface_totals) == pytest.approx(tuple(grid_totals))


def assert_estimates_quantile(
    estimate: float, quantile: float, values: list[float]
) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values) <= (quantile + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.01) * len(values) - 1
    )


def query_grouped_values(query: str, data_dir: str) -> dict:
    return dict(
        tuple(row.values())
        for row in collect_records(run_duckdb_query(query, data_dir))
    )


def test_approx_distinct_count_is_accurate_and_ignores_duplicates(spark):
    def estimate_location_count(num_rows: int) -> int:
        columns = {
            "location_name": F.hex(F.col("id") % 200_000),
            "country": F.lit("A"),
            "last_updated": F.lit(""),
        }
        return collect_by_key(
            sketches.approximate_coverage(spark.range(num_rows).withColumns(columns)),
            "period",
            "locations",
        )["all"]

    assert (
        estimate_location_count(200_000)
        == estimate_location_count(700_000)
        == pytest.approx(200_000, rel=0.03)
    )
