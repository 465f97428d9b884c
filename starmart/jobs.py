"""Registry of the jobs and reports that can be run by name, grouped by subject area."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.plans.estimates import best_sellers, distinct_counts, order_values
from starmart.plans.ingest import database_load, feed_layout, feed_load
from starmart.plans.loads import (
    backfill,
    comparison,
    current_payments,
    late_rows,
    members,
    merge,
    publishing,
    restatement,
    verification,
)
from starmart.plans.models import (
    baskets,
    categorisation,
    discount_effect,
    forecast,
    identity,
    payment_anomalies,
    return_risk,
    segments,
)
from starmart.plans.quality import (
    anomalies,
    checks,
    dictionary,
    ledger,
    profiling,
    quarantine,
    resends,
    warehouse_keys,
)
from starmart.plans.reports import (
    budget,
    enrichment,
    kpis,
    payments,
    products,
    revenue,
    sales,
    stock,
)
from starmart.plans.star import build
from starmart.streaming import (
    feed_ingest,
    live_aggregates,
    monitors,
    new_lines,
    payment_match,
)

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, list[Job]] = {
    "ingest": [
        database_load.database_round_trip,
        feed_layout.csv_header_check,
        feed_layout.csv_infer_schema,
        feed_load.csv_technical_rejects,
        feed_load.load_customers_csv,
        feed_load.load_products_csv,
    ],
    "star": [
        build.build_dim_channel,
        build.build_dim_customer,
        build.build_dim_product,
        build.build_fact_budget,
        build.build_fact_sales,
        build.build_fact_stock,
    ],
    "loads": [
        backfill.extend_fact_sales,
        backfill.incremental_load_restart,
        backfill.load_log,
        backfill.profile_daily_orders,
        backfill.route_batch_rows,
        backfill.watermark_lifecycle,
        comparison.diff_sales_facts,
        current_payments.upsert_payments,
        late_rows.recover_late_rows,
        members.incremental_load_new_members,
        members.refresh_dim_customer,
        merge.merge_fact_sales,
        publishing.publish_warehouse,
        restatement.restate_sales_costs,
        verification.post_load_checks,
    ],
    "quality": [
        anomalies.anomaly_rate,
        anomalies.quality_report,
        checks.check_duplicate_keys,
        checks.check_missing_values,
        checks.check_orphans,
        checks.check_price_outliers,
        checks.check_suspect_values,
        checks.staging_issue_counts,
        dictionary.check_dictionary,
        ledger.reconcile_load_counts,
        profiling.calendar_coverage,
        profiling.preview_orders,
        profiling.profile_channels,
        profiling.profile_city_variants,
        profiling.profile_order_period,
        profiling.profile_order_status,
        profiling.profile_payments,
        profiling.profile_row_counts,
        profiling.suggest_city_mappings,
        quarantine.quarantine_customers,
        quarantine.quarantine_order_lines,
        quarantine.quarantine_orders,
        quarantine.quarantine_stock_movements,
        resends.profile_resent_rows,
        warehouse_keys.check_warehouse_keys,
    ],
    "reports": [
        budget.actual_vs_budget,
        budget.actual_vs_budget_monthly,
        budget.best_budget_achievement,
        budget.budget_variance,
        enrichment.lookup_order_lines,
        kpis.kpi_discount_impact,
        kpis.kpi_revenue_summary,
        kpis.kpi_sales_by_category,
        kpis.kpi_sales_by_channel,
        kpis.kpi_sales_by_city,
        kpis.kpi_sales_by_month,
        kpis.kpi_sales_lines,
        payments.receivables_ageing,
        payments.reconcile_payments,
        products.inactive_product_sales,
        products.kpi_return_rate,
        products.product_revenue_classes,
        revenue.revenue_bridge,
        revenue.revenue_definitions,
        sales.customer_cohorts,
        sales.measure_rollup,
        sales.measures_by_order,
        sales.sales_by_status,
        stock.stock_balance_monthly,
        stock.stock_vs_sales,
    ],
    "estimates": [
        best_sellers.approx_best_sellers,
        distinct_counts.approx_column_profile,
        distinct_counts.approx_distinct_customers,
        order_values.approx_order_value_quantiles,
    ],
    "models": [
        baskets.frequent_product_sets,
        categorisation.suggest_product_category,
        discount_effect.discount_effect_model,
        forecast.revenue_forecast,
        identity.customer_identity_groups,
        payment_anomalies.payment_anomaly_scores,
        return_risk.return_risk_model,
        segments.customer_segments,
    ],
    "streaming": [
        feed_ingest.stream_csv_ingest,
        live_aggregates.stream_daily_orders,
        live_aggregates.stream_stock_balance,
        monitors.stream_budget_attainment,
        monitors.stream_quality_monitor,
        new_lines.stream_new_order_lines,
        payment_match.stream_order_payment_match,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
