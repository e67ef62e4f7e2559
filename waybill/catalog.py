"""Registry of jobs that require only a SparkSession and a source path and return a DataFrame."""

from __future__ import annotations

from waybill.history.customers import (
    customer_as_of_shipment,
    customer_location_history,
    upsert_customers,
)
from waybill.history.merge import merge_shipment_changes
from waybill.history.partitions import refresh_changed_partitions
from waybill.history.sequences import (
    resequence_customer_history,
    status_transition_times,
)
from waybill.history.snapshots import daily_mart_snapshots
from waybill.learning.anomalies import shipment_anomaly_scores
from waybill.learning.attribution import delay_driver_effects
from waybill.learning.customers import customer_lapse_risk, customer_segments
from waybill.learning.deliveries import late_delivery_risk, transit_days_prediction
from waybill.learning.disruptions import (
    archived_disruption_periods,
    delivery_disruption_periods,
    disrupted_shipments,
)
from waybill.learning.volumes import warehouse_volume_forecast
from waybill.plans.cleaning import clean_intake_shipments
from waybill.plans.daily import daily_refresh
from waybill.plans.enrichment import process_intake_ungated
from waybill.plans.etl import etl_publish_processed, etl_quality_gate, source_row_counts
from waybill.plans.extracts import (
    export_csv_extract,
    extract_file_audit,
    load_csv_extract,
)
from waybill.plans.model_tests import model_test_suite
from waybill.plans.models import (
    build_enriched_model,
    build_performance_mart,
    monthly_mart_from_published,
    publish_model_catalog,
)
from waybill.plans.recovery_drill import daily_refresh_restart
from waybill.plans.reload import reload_source_tables
from waybill.plans.summaries import carrier_cost_report, regional_delivery_report
from waybill.plans.synthetic import generate_test_dimensions, generate_test_shipments
from waybill.plans.transfers import database_bulk_load
from waybill.quality.constraints import (
    audit_column_constraints,
    audit_foreign_keys,
    audit_unique_keys,
)
from waybill.quality.feeds import change_feed_health, extract_source_reconciliation
from waybill.quality.identities import customer_identity_clusters
from waybill.quality.intake import (
    branch_reconciliation,
    cleaning_quarantine,
    intake_column_profile,
    intake_source_diff,
)
from waybill.quality.stored import (
    double_booked_shipments,
    label_spelling_audit,
    repaired_performance_mart,
    status_date_conflicts,
)
from waybill.reports.billing import (
    carrier_tariff_fit,
    cost_by_weight_band,
    shipping_cost_outliers,
    stratified_audit_sample,
)
from waybill.reports.carriers import (
    monthly_carrier_scorecard,
    performance_subtotals,
    rolling_on_time_rate,
)
from waybill.reports.customer_sequences import (
    carrier_switch_after_delay,
    consolidation_batches,
    customer_late_streaks,
    customer_running_spend,
)
from waybill.reports.customers import (
    customer_cohort_retention,
    customer_shipping_summary,
    customer_spend_concentration,
    top_customers_per_region,
)
from waybill.reports.lanes import (
    best_carrier_per_lane,
    lane_performance,
    transit_time_percentiles,
)
from waybill.reports.punctuality import (
    carrier_arrival_curves,
    carrier_promise_revisions,
    on_time_change_breakdown,
)
from waybill.reports.sketches import (
    approx_active_customers,
    approx_carrier_overlap,
    approx_cost_quantiles,
    approx_heavy_customers,
)
from waybill.reports.warehouses import (
    overdue_backlog_ageing,
    warehouse_daily_load,
    warehouse_volume_balancing,
)
from waybill.streaming.change_log import stream_enrich_changes
from waybill.streaming.counters import (
    stream_hourly_carrier_activity,
    stream_quality_counters,
)
from waybill.streaming.holding import stream_hold_and_release
from waybill.streaming.ingest import stream_extract_ingest
from waybill.streaming.mart import stream_performance_mart
from waybill.streaming.tracking import (
    stream_booking_to_delivery,
    stream_overdue_alerts,
    stream_shipment_tracker,
)

JOBS_BY_TOPIC = {
    "Loading and publishing": (
        etl_publish_processed,
        etl_quality_gate,
        carrier_cost_report,
        regional_delivery_report,
        build_enriched_model,
        build_performance_mart,
        publish_model_catalog,
        model_test_suite,
        daily_refresh,
        daily_refresh_restart,
        monthly_mart_from_published,
        reload_source_tables,
        database_bulk_load,
        export_csv_extract,
        load_csv_extract,
        extract_file_audit,
        generate_test_dimensions,
        generate_test_shipments,
        clean_intake_shipments,
        process_intake_ungated,
        source_row_counts,
    ),
    "Data quality": (
        cleaning_quarantine,
        audit_unique_keys,
        audit_foreign_keys,
        audit_column_constraints,
        branch_reconciliation,
        status_date_conflicts,
        double_booked_shipments,
        label_spelling_audit,
        intake_column_profile,
        intake_source_diff,
        customer_identity_clusters,
        change_feed_health,
        extract_source_reconciliation,
        repaired_performance_mart,
    ),
    "Changes and history": (
        merge_shipment_changes,
        refresh_changed_partitions,
        resequence_customer_history,
        daily_mart_snapshots,
        upsert_customers,
        customer_location_history,
        customer_as_of_shipment,
        status_transition_times,
    ),
    "Reports": (
        monthly_carrier_scorecard,
        lane_performance,
        performance_subtotals,
        rolling_on_time_rate,
        warehouse_daily_load,
        overdue_backlog_ageing,
        transit_time_percentiles,
        best_carrier_per_lane,
        cost_by_weight_band,
        shipping_cost_outliers,
        customer_shipping_summary,
        customer_running_spend,
        customer_cohort_retention,
        top_customers_per_region,
        customer_spend_concentration,
        customer_late_streaks,
        carrier_switch_after_delay,
        approx_active_customers,
        approx_cost_quantiles,
        approx_heavy_customers,
        approx_carrier_overlap,
        stratified_audit_sample,
        consolidation_batches,
        warehouse_volume_balancing,
        carrier_tariff_fit,
        carrier_arrival_curves,
        on_time_change_breakdown,
        carrier_promise_revisions,
    ),
    "Streams, replayed from stored feeds": (
        stream_extract_ingest,
        stream_enrich_changes,
        stream_shipment_tracker,
        stream_performance_mart,
        stream_hourly_carrier_activity,
        stream_quality_counters,
        stream_overdue_alerts,
        stream_booking_to_delivery,
        stream_hold_and_release,
    ),
    "Models": (
        delay_driver_effects,
        late_delivery_risk,
        transit_days_prediction,
        warehouse_volume_forecast,
        customer_segments,
        customer_lapse_risk,
        shipment_anomaly_scores,
        delivery_disruption_periods,
        archived_disruption_periods,
        disrupted_shipments,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
