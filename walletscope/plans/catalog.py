"""Every named wallet job, by name. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from walletscope.plans import (
    customers, drift, estimates, forecasts, levels, models, payments, quality, refresh, reports,
    risk, samples, snapshots, stored, suite, trends)
from walletscope.streaming.jobs import STREAMS

JOBS = {
    **reports.REPORTS,
    "top_transaction_types_as_written": reports.top_transaction_types_as_written,
    "rfm_segment_summary_as_written": reports.rfm_segment_summary_as_written,
    **trends.TRENDS,
    **customers.CUSTOMERS,
    **quality.QUALITY,
    **refresh.REFRESH,
    **payments.PAYMENTS,
    **snapshots.SNAPSHOTS,
    **stored.STORED,
    **drift.DRIFT,
    **levels.LEVELS,
    **risk.RISK,
    "report_suite": suite.report_suite,
    **STREAMS,
    **estimates.ESTIMATES,
    **forecasts.FORECASTS,
    **samples.SAMPLES,
    **models.MODELS,
}

# Jobs whose rows come in a defined total order.
ORDERED = {
    "top_transaction_types", "top_transaction_types_as_written", "category_share_by_type",
    "top_paying_customers", "category_count_distribution", "scenario_count_distribution",
    "spend_distribution", "january_cohort_retention", "cohort_retention_matrix",
    "rfm_segment_summary", "rfm_segment_summary_as_written", "billing_monthly_trend",
    "billing_subcategory_trend", "billing_subcategory_pivot", "billing_subcategory_share",
    "utility_customer_index",
    "transaction_amount_histogram", "payment_channel_share", "status_breakdown_monthly",
    "month_over_month_growth", "year_over_year_growth", "moving_average_7d",
    "failure_rate_by_scenario", "promotion_uptake_monthly", "discount_summary_by_category",
    "hourly_weekday_heatmap", "weekly_type_trend", "daily_transaction_counts",
    "category_spend_index", "monthly_cumulative_spend", "platform_monthly_pivot",
    "dau_mau_stickiness", "rolling_30d_active_users", "active_day_distribution",
    "top_spenders", "first_payment_scenario", "inter_payment_gap_distribution",
    "monthly_cohort_retention", "new_vs_returning_monthly", "orphan_scenario_report",
    "spend_concentration", "time_to_second_payment", "weekly_cohort_retention",
    "platform_switching", "promotion_first_payment_retention",
}
