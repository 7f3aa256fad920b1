"""Installed and transfer capacity, adequacy, grid projects and gas transport."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.areas import with_country_code
from gridframe.feeds.gas import ALLOCATION, FIRM_CAPACITY, PHYSICAL_FLOW
from gridframe.functions.numbers import percent
from gridframe.functions.times import HOUR, utc_date
from gridframe.operators.aggregates import mean_where, resample, sum_where, summarize
from gridframe.operators.ranking import mark_latest, add_row_numbers, top_k
from gridframe.operators.reshape import union_all
from gridframe.session import materialize


def aggregate_installed_capacity(
    installed_capacity: DataFrame, regions: DataFrame
) -> DataFrame:
    """Sum installed capacity per year, country and technology.

    Area types are aggregated separately because they overlap geographically.
    """
    keys = ["year", "country_code", "area_type", "technology"]
    with_code = with_country_code(installed_capacity, regions)
    return summarize(
        with_code,
        keys,
        installed_mw=F.sum("installed_mw"),
        areas=F.count_distinct("area"),
    )


def rank_areas_by_adequacy(margins: DataFrame) -> DataFrame:
    """Rank areas within each year by year-ahead margin, highest first."""
    order_by = [
        F.desc_nulls_last("margin_mw"),
        F.asc_nulls_last("area"),
        F.asc_nulls_last("area_type"),
    ]
    return add_row_numbers(margins, order_by, ["year"])


def allocation_ratio(allocations: DataFrame) -> DataFrame:
    """Compare allocated to requested transfer capacity per border, contract and timestamp, flagging the latest."""
    series_keys = ["out_area", "in_area", "contract"]
    totals = summarize(
        allocations,
        [*series_keys, "ts"],
        allocated_mw=F.sum("allocated_mw"),
        requested_mw=F.sum("requested_mw"),
        allocation_pct=percent(F.sum("allocated_mw"), F.sum("requested_mw")),
        mean_price=F.avg("price"),
    )
    return mark_latest(materialize(totals), series_keys, ["ts"])


def rank_grid_projects(projects: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` borders and top `k` projects by active new capacity, and the asset count per status."""
    active = projects.where(F.col("status") == "Active")
    border_label = F.array_join(
        F.array("out_area", "in_area"), " -> ", null_replacement="?"
    ).alias("label")
    by_border = summarize(active, [border_label], value=F.sum("new_capacity_mw"))
    by_project = summarize(
        active,
        [F.coalesce("name", "asset").alias("label")],
        value=F.max("new_capacity_mw"),
    )
    by_status = summarize(
        projects,
        [F.col("status").alias("label")],
        value=F.count_distinct("asset").cast("double"),
    )
    order_by = [F.desc_nulls_last("value"), F.asc_nulls_last("label")]
    rankings = {
        "border": top_k(by_border, order_by, k),
        "project": top_k(by_project, order_by, k),
        "status": add_row_numbers(by_status, order_by),
    }
    return union_all(
        df.select(F.lit(name).alias("ranking"), "label", "position", "value")
        for name, df in rankings.items()
    )


def summarize_gas_flows(records: DataFrame) -> DataFrame:
    """Aggregate daily flow, allocation and firm capacity per point, with a rollup across points per operator."""
    keys = ["operator", "point", "direction", "utc_day"]
    indicator = F.col("indicator")
    total_flow = sum_where(indicator == PHYSICAL_FLOW, "value")
    aggs = {
        "flow_total": total_flow,
        "flow_per_hour": total_flow / 24,
        "mean_allocation": mean_where(indicator == ALLOCATION, "value"),
        "firm_total": sum_where(indicator == FIRM_CAPACITY, "value"),
    }
    grain = (
        F.when(F.grouping("point") == 0, "point").otherwise("operator").alias("grain")
    )
    with_day = records.withColumn("utc_day", utc_date("period_from"))
    grouped = with_day.groupingSets([keys, ["operator", "direction", "utc_day"]], *keys)
    return grouped.agg(
        grain, *[expr.alias(name) for name, expr in aggs.items()]
    ).select("grain", *keys, *aggs)


def aggregate_gas_entry_flows(records: DataFrame, step: timedelta = HOUR) -> DataFrame:
    """Compute hourly physical gas flow into each country's grids, using the operator key prefix as the country."""
    entry_flows = records.where(
        (F.col("indicator") == PHYSICAL_FLOW) & (F.col("direction") == "entry")
    )
    country = F.substring_index("operator", "-", 1).alias("country_code")
    hourly_flow = F.sum("value") / (step / HOUR)
    with_ts = entry_flows.withColumnRenamed("period_from", "ts")
    return resample(
        with_ts, [country], step, flow_per_hour=hourly_flow, records=F.count("*")
    )
