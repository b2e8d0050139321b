"""Dashboard KPIs, derived from the reports. KPI results have exactly one row, even when there are no events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import first_row, sum_if
from eventmart.operators.star import union_tables

MISSING_LABEL = "N/A"

# Label and count columns for each charted report.
CHARTS = {
    "by_type": ("event_type", "count"),
    "by_day": ("date", "events"),
    "by_region": ("region", "activity"),
    "by_platform": ("platform", "events"),
}


def build_chart_data(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the charted reports into one DataFrame of ``report``, ``label`` (as a string) and ``events``."""
    charts = {
        name: reports[name].select(
            F.col(label).cast("string").alias("label"), F.col(count).alias("events")
        )
        for name, (label, count) in CHARTS.items()
        if name in reports
    }
    return union_tables(charts, "report")


def compute_kpis(charts: DataFrame) -> DataFrame:
    """Compute all four KPIs from the output of :func:`build_chart_data`. A null region counts as active."""
    event_count = sum_if(F.col("report") == "by_type", "events")
    return charts.agg(
        event_count.alias("total_events"),
        F.format_number(event_count, 0).alias("total_events_label"),
        _top_label("by_type").alias("top_event"),
        F.count_if(F.col("report") == "by_region").alias("active_regions"),
        _top_label("by_platform").alias("top_platform"),
    )


def kpi_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute all four KPIs from the ``by_type``, ``by_region`` and ``by_platform`` reports."""
    return compute_kpis(
        build_chart_data(
            {name: reports[name] for name in ("by_type", "by_region", "by_platform")}
        )
    )


def total_events(by_type: DataFrame) -> DataFrame:
    """Return the total event count."""
    return compute_kpis(build_chart_data({"by_type": by_type})).select("total_events")


def top_event(by_type: DataFrame) -> DataFrame:
    """Return the most frequent event type, in upper case."""
    return compute_kpis(build_chart_data({"by_type": by_type})).select("top_event")


def active_regions(by_region: DataFrame) -> DataFrame:
    """Return the number of regions with activity."""
    return compute_kpis(build_chart_data({"by_region": by_region})).select(
        "active_regions"
    )


def top_platform(by_platform: DataFrame) -> DataFrame:
    """Return the platform with the most events, in upper case."""
    return compute_kpis(build_chart_data({"by_platform": by_platform})).select(
        "top_platform"
    )


def _top_label(report: str) -> Column:
    """Return the upper-cased top label, or ``MISSING_LABEL`` if null or absent. Ties go to the smallest label."""
    top_row = first_row(
        ["report", "label"], [F.col("report") != report, -F.col("events"), "label"]
    )
    return F.coalesce(
        F.when(top_row["report"] == report, F.upper(top_row["label"])),
        F.lit(MISSING_LABEL),
    )
