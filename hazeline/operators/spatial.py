"""Aggregate history readings on a global latitude/longitude grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import all_finite, bin_index

# The smoothing kernel is truncated at this many standard deviations from its centre.
_KERNEL_RADIUS_SIGMAS = 3


def density_grid(history: DataFrame, cell_degrees: float = 10.0) -> DataFrame:
    """Compute the count, sum and mean of temperature readings in each non-empty grid cell."""
    return (
        history.filter(all_finite(["latitude", "longitude", "temperature_celsius"]))
        .groupBy(
            bin_index("latitude", cell_degrees).alias("lat_cell"),
            bin_index("longitude", cell_degrees).alias("lon_cell"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature_celsius").alias("sum_temp"),
            F.avg("temperature_celsius").alias("avg_temp"),
        )
    )


def heat_surface(
    history: DataFrame, cell_degrees: float = 1.0, bandwidth_degrees: float = 3.0
) -> DataFrame:
    """Smooth the readings into a surface, evaluated at the centre of each cell within the kernel radius of a reading.

    ``density`` is the smoothed reading count, ``heat`` the smoothed temperature sum, and ``avg_temp`` is
    ``heat / density``. The kernel is a Gaussian in degrees. It wraps around the date line and is reflected at
    the poles, which preserves the total reading count and temperature sum. Latitudes outside [-90, 90] are
    invalid and are excluded.

    Only the binning step scans the history; smoothing is a separable convolution over the grid.
    """
    cells_to_pole = round(90 / cell_degrees)
    if not math.isclose(cells_to_pole * cell_degrees, 90):
        raise ValueError("The cell size must divide 90 degrees.")
    cells_per_circle = 4 * cells_to_pole
    kernel = _gaussian_kernel(bandwidth_degrees / cell_degrees)

    wrapped_lon_cell = (
        F.pmod(
            F.col("lon_cell") + F.col("offset") + cells_per_circle // 2,
            F.lit(cells_per_circle),
        )
        - cells_per_circle // 2
    )
    cells_from_south_pole = F.pmod(
        F.col("lat_cell") + F.col("offset") + cells_to_pole, F.lit(cells_per_circle)
    )
    reflected_lat_cell = (
        F.least(cells_from_south_pole, cells_per_circle - 1 - cells_from_south_pole)
        - cells_to_pole
    )

    surface = density_grid(
        history.filter(F.col("latitude").between(-90, 90)), cell_degrees
    ).select(
        "lat_cell",
        "lon_cell",
        F.col("readings").alias("density"),
        F.col("sum_temp").alias("heat"),
    )
    kernel_taps = F.array(
        *(
            F.struct(F.lit(offset).alias("offset"), F.lit(weight).alias("share"))
            for offset, weight in kernel
        )
    )
    for axis, target_cell in (
        ("lon_cell", wrapped_lon_cell),
        ("lat_cell", reflected_lat_cell),
    ):
        surface = (
            surface.select("*", F.inline(kernel_taps))
            .withColumn(axis, target_cell)
            .groupBy("lat_cell", "lon_cell")
            .agg(
                *(
                    F.sum(F.col(name) * F.col("share")).alias(name)
                    for name in ("density", "heat")
                )
            )
        )
    return surface.select(
        ((F.col("lat_cell") + 0.5) * cell_degrees).alias("latitude"),
        ((F.col("lon_cell") + 0.5) * cell_degrees).alias("longitude"),
        "density",
        "heat",
        (F.col("heat") / F.col("density")).alias("avg_temp"),
    )


def _gaussian_kernel(sigma_cells: float) -> list[tuple[int, float]]:
    """Return (cell offset, weight) pairs, with the weights normalized to sum to 1."""
    radius = math.floor(_KERNEL_RADIUS_SIGMAS * sigma_cells)
    weights = {
        offset: math.exp(-0.5 * (offset / sigma_cells) ** 2)
        for offset in range(-radius, radius + 1)
    }
    total = sum(weights.values())
    return [(offset, weight / total) for offset, weight in weights.items()]
