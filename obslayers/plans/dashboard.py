"""The whole dashboard page as one table of sections.

Each section of the page (headline figures, the continent table in display
order, both chart series, the continent filter, the city table and the map)
becomes rows ``(section, position, item)`` where ``item`` is the row as JSON. A
front end reads one table instead of collecting the gold tables into its own
process; nothing here is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslayers.operators import reports


def _section(name: str, df: DataFrame, position: str | None = None) -> DataFrame:
    pos = F.col(position).cast("int") if position else F.lit(None).cast("int")
    items = [c for c in df.columns if c != position]
    return df.select(F.lit(name).alias("section"), pos.alias("position"),
                     F.to_json(F.struct(*items), {"ignoreNullFields": "false"}).alias("item"))


def dashboard_page(latest: DataFrame, summary: DataFrame, continent: str = reports.ALL
                   ) -> DataFrame:
    """All sections of the dashboard for one continent filter (default ``All``)."""
    parts = [
        _section("kpis", reports.global_kpis(latest, summary)),
        _section("continent_table", reports.warmest_continents(summary), "position"),
        _section("continent_series", reports.continent_series(summary)),
        _section("continent_options", reports.continent_options(latest), "position"),
        _section("city_table", reports.city_table(latest, continent), "position"),
        _section("map_points", reports.map_points(latest)),
        _section("summary_text", reports.summary_report_text(summary)),
    ]
    page = parts[0]
    for part in parts[1:]:
        page = page.unionByName(part)
    return page
