"""Customer churn analysis that reuses the cohort, trend and exit logic on order data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelrisk.functions.numeric import finite_or_null
from panelrisk.functions.scores import rounded_sort_key
from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.operators import cohorts
from panelrisk.operators.lookback import LookbackSpec
from panelrisk.operators.ordering import top_rows

SPENDING = cohorts.PanelKeys(entity="custkey", year="order_year")


@dataclass(frozen=True)
class ChurnStudy:
    """Churn study settings. A customer with no order in ``active_since`` or later has churned."""

    as_of_year: int = 1998
    horizon: int = 2
    active_since: int = 2001
    excluded_segment: str = "HOUSEHOLD"
    list_length: int = 25


def aggregate_yearly_spend(orders: DataFrame) -> DataFrame:
    """Sum order totals per customer and calendar year. Years without orders have no row."""
    return (
        orders.filter("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
        .groupBy(*columns(custkey="o_custkey", order_year="year(o_orderdate)"))
        .agg(*columns(spend=finite_or_null(f"sum({finite_or_null('o_totalprice')})")))
    )


def find_steepest_declines(
    orders: DataFrame, customers: DataFrame, study: ChurnStudy = ChurnStudy()
) -> DataFrame:
    """Return the customers with the steepest spend decline up to the as-of year, with churn labels.

    As with institutions, the segment exclusion only applies to customers that are still active.
    """
    as_of_years = [study.as_of_year]
    spend = aggregate_yearly_spend(orders)
    history = with_sql_columns(
        cohorts.entity_history(spend, SPENDING, as_of_years),
        exit_year=cohorts.exit_year(f"last_year < {study.active_since}"),
    )
    segment_customers = customers.filter(
        col("c_mktsegment") == study.excluded_segment
    ).selectExpr("c_custkey AS custkey", "true AS in_segment")
    in_scope = history.join(segment_customers, "custkey", "left").filter(
        "in_segment IS NULL OR exit_year IS NOT NULL"
    )
    trends = LookbackSpec(SPENDING, last=("spend",), trend=("spend",)).windows(
        spend, as_of_years
    )
    candidates = cohorts.build_at_risk_cohorts(in_scope).join(
        trends.filter("spend__pct3 IS NOT NULL").drop("last_year"),
        ["custkey", cohorts.AS_OF],
    )
    sort_keys = [expr(rounded_sort_key("spend__pct3", 9)), "custkey"]
    return top_rows(candidates, sort_keys, study.list_length, "risk_rank").selectExpr(
        "risk_rank",
        "custkey",
        "spend__last AS spend_last",
        "spend__slope AS spend_slope",
        "spend__pct3 AS spend_pct3",
        "exit_year",
        f"{cohorts.horizon_label(study.horizon, study.active_since)} = 1 AS exited",
    )
