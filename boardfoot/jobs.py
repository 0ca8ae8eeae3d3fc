"""The jobs that the command line offers. Each takes a session and a source, and returns a DataFrame."""

from __future__ import annotations

from boardfoot.forecasting import jobs as forecasting
from boardfoot.plans import (
    acceptance,
    bronze,
    calendar,
    corrections,
    gold,
    monthly_totals,
    quality,
    refresh,
    silver,
    streams,
    views,
)
from boardfoot.reports import (
    audit,
    dashboard,
    grounding,
    logistics,
    margins,
    mills,
    pricing,
    service,
)
from boardfoot.semantic import jobs as metrics
from boardfoot.sources import deliveries
from boardfoot.streaming import ingest

JOBS_BY_AREA = {
    "Lakehouse": (
        refresh.lakehouse_full_refresh,
        refresh.refresh,
        refresh.refresh_sales,
        bronze.bronze_stream_ingest,
        bronze.bronze_batch_load,
        bronze.sales_clustered_write,
        silver.silver_dimensions,
        silver.silver_fact_sales,
        gold.gold_fact_sales,
        gold.repair_gold_sales,
        gold.gold_fact_inventory,
        gold.gold_fact_production,
        gold.gold_fact_logistics,
        gold.gold_layout_by_month,
        views.gold_views_publish,
        views.metric_summary_publish,
        calendar.calendar_build,
    ),
    "Data quality": (
        deliveries.monthly_deliveries,
        quality.sales_expectation_metrics,
        quality.sales_quarantine,
        quality.sales_expectation_modes,
        quality.dimension_key_duplicates,
        quality.fact_orphan_keys,
        quality.missing_dimension_rows,
        quality.sales_row_reconciliation,
        quality.on_time_flag_check,
        acceptance.lakehouse_acceptance,
    ),
    "Corrections": (
        corrections.merge_sales,
        corrections.sales_change_feed,
        corrections.sales_version_overstatement,
        monthly_totals.metrics_from_change_feed,
    ),
    "Streams": (
        ingest.ingest_shipments,
        streams.stream_silver_sales,
        streams.stream_gold_sales,
        streams.stream_monthly_metrics,
        streams.stream_sales_upsert,
        streams.stream_customer_upsert,
    ),
    "Governed metrics": (
        metrics.metric_view_publish,
        metrics.operations_metrics_publish,
        views.metric_catalog_publish,
        metrics.metric_view_adhoc_query,
        metrics.metric_view_sql_query,
        metrics.metrics_by_region,
        metrics.metrics_by_period,
        metrics.metrics_by_dimension,
        metrics.metrics_drill_region_mill,
        metrics.metrics_by_customer_segment,
        grounding.value_dictionary,
        grounding.value_dictionary_sampled,
    ),
    "Dashboard": (
        dashboard.dashboard_refresh,
        dashboard.kpi_counters_filtered,
        dashboard.dashboard_cross_filter,
        dashboard.top_mills,
        dashboard.top_bottom_customers,
        dashboard.product_family_mix,
        dashboard.family_kpis_last_90_days,
    ),
    "Margins and prices": (
        margins.margin_at_fixed_channel_mix,
        margins.margin_bridge_by_cell,
        margins.margin_bridge,
        margins.net_sales_year_over_year,
        pricing.federated_price_discount,
        pricing.price_list_discount_by_region,
        pricing.realized_vs_list_discount,
    ),
    "Mills and deliveries": (
        service.on_time_slip,
        service.on_time_slip_customers,
        service.region_fill_rate,
        mills.mill_yield_monthly,
        mills.mill_yield_margin_change,
        mills.yield_vs_baseline,
        mills.production_by_shift,
        mills.inventory_daily,
        mills.inventory_turns,
        mills.mill_monthly_scorecard,
        logistics.lead_time_box_plot,
        logistics.lead_time_box_plot_approx,
        logistics.logistics_summary,
    ),
    "Forecasts": (
        forecasting.forecast_series_monthly,
        forecasting.forecast_train,
        forecasting.score_request_files,
        forecasting.forecast_next_months,
        forecasting.forecast_backtest,
        forecasting.forecast_gap_filled,
        forecasting.forecast_family_region,
        forecasting.forecast_vs_inventory,
    ),
    "Audit": (
        audit.audit_recent_activity,
        audit.audit_usage_by_user,
        audit.audit_weekly_feedback,
        audit.audit_thumbs_down_questions,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
