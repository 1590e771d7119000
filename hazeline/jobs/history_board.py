"""Global history dashboard. Only the scatter panel is sampled; all other panels use the full history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.jobs.panels import write_panels
from hazeline.models.isolation import IsolationForest
from hazeline.operators import climate
from hazeline.operators.spatial import density_grid, heat_surface

# Panels listed after the KPIs in the summary, mapped to their (label, value) columns.
_SUMMARY_COLUMNS = {
    "hottest": ("country", "avg_temp"),
    "coldest": ("country", "avg_temp"),
    "pm2_5": ("location_name", "avg_pm2_5"),
    "conditions": ("condition_text", "readings"),
    "visibility": ("humidity_zone", "avg_visibility_km"),
}


def sample_with_outlier_flags(history: DataFrame) -> DataFrame:
    """Sample records for the scatter plot and flag those that are outliers relative to the full history."""
    return IsolationForest.fit(history).mark(climate.sample_scatter_records(history))


def build_history_dashboard(
    history: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write all panels and return the stored tables. Each panel scans ``history``, so it should be a typed table."""
    panel_builders = {
        "scatter": lambda: sample_with_outlier_flags(history),
        "uv_boxes": lambda: climate.uv_box_plots(history),
        "wind": lambda: climate.wind_distribution(history),
        "temperature_grid": lambda: density_grid(history),
        "heat_surface": lambda: heat_surface(history),
        "kpi": lambda: climate.compute_history_kpis(history),
        "hottest": lambda: climate.rank_countries_by_temperature(history, hottest=True),
        "coldest": lambda: climate.rank_countries_by_temperature(
            history, hottest=False
        ),
        "pm2_5": lambda: climate.most_polluted_locations(history),
        "conditions": lambda: climate.condition_shares(history),
        "visibility": lambda: climate.visibility_by_humidity(history),
    }
    return write_panels(history.sparkSession, panel_builders, output_dir)


def summarize_dashboard(panels: dict[str, DataFrame]) -> DataFrame:
    """Union the dashboard's KPIs, rankings and visibility averages into ``panel``, ``label``, ``figure`` rows."""
    kpis = panels["kpi"].withColumnRenamed("total_records", "records")
    panel_summaries = {"kpi": kpis.unpivot([], kpis.columns, "label", "figure")}
    panel_summaries.update(
        {
            name: panels[name].select(*columns).toDF("label", "figure")
            for name, columns in _SUMMARY_COLUMNS.items()
        }
    )
    labeled_dfs = (
        df.select(F.lit(name).alias("panel"), "label", F.col("figure").cast("double"))
        for name, df in panel_summaries.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
