"""Job registry. Batch jobs take a session and a data directory and return a DataFrame; streaming jobs read an inbox."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.analytics import (
    allocation,
    features,
    maintenance,
    money,
    occupancy,
    residents,
    roommates,
    swaps,
)
from bunkhouse.learning import fault_clusters, payment_risk, prices, repairs
from bunkhouse.plans import (
    dimensions,
    facts,
    live_views,
    recovery,
    refresh,
    retention,
    site,
    steps,
    store_load,
    table_loads,
)
from bunkhouse.quality import audits, codes, line_rules, profiles, quarantine
from bunkhouse.reports import store, warehouse
from bunkhouse.sources import csv_feeds
from bunkhouse.streaming import alerts, payments, requests, rooms, routing

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        site.setup_from_files,
        site.load_and_refresh,
        recovery.resume_after_stop,
        live_views.publish_live_views,
        steps.run_scheduled_steps,
        retention.archive_former_students,
        store_load.load_store,
        store_load.refusal_reasons,
        table_loads.load_students,
        table_loads.load_dormitories,
        table_loads.load_room_types,
        table_loads.load_rooms,
        table_loads.load_staff,
        table_loads.load_applications,
        table_loads.load_room_assignments,
        table_loads.load_payments,
        table_loads.load_maintenance_requests,
        table_loads.assign_surrogate_keys,
        refresh.refresh_warehouse,
        dimensions.build_dim_date,
        dimensions.build_dim_dormitory,
        dimensions.build_dim_staff,
        dimensions.build_dim_room,
        dimensions.build_dim_feature,
        facts.build_fact_occupancy,
        facts.build_fact_maintenance,
        facts.build_bridge_room_feature,
        facts.merge_fact_maintenance,
        csv_feeds.read_master_csv,
        csv_feeds.read_event_csv,
        store.report_current_occupancy,
        store.report_payments_by_month,
        store.report_maintenance_completion,
        warehouse.report_monthly_occupancy,
        warehouse.report_maintenance_cost,
        warehouse.report_room_features,
        warehouse.view_occupancy,
        warehouse.view_maintenance,
        line_rules.check_required_values,
        line_rules.check_text_lengths,
        line_rules.check_value_ranges,
        line_rules.check_status_domains,
        line_rules.check_date_order,
        codes.check_repeated_codes,
        codes.check_unique_values,
        codes.unresolved_lookups,
        quarantine.quarantine_event_lines,
        profiles.profile_event_feed,
        profiles.approx_hot_codes,
        audits.audit_store,
        audits.implausible_records,
        audits.room_history_drift,
        occupancy.bed_day_occupancy,
        occupancy.overbooked_periods,
        occupancy.vacancy_periods,
        occupancy.free_beds_for_period,
        occupancy.room_stock_by_month,
        residents.overlapping_student_stays,
        residents.application_funnel,
        residents.cohort_retention,
        residents.approx_distinct_residents,
        residents.dormitory_move_rank,
        roommates.roommate_pairs,
        roommates.roommate_groups,
        roommates.pest_contact_distance,
        allocation.allocate_waiting_applications,
        allocation.plan_year_allocation,
        swaps.room_swap_cycles,
        money.payments_at_historic_price,
        money.pending_payment_aging,
        money.dormitory_margin_rollup,
        money.revenue_trend,
        money.rent_roll,
        features.room_features_from_feed,
        features.revenue_by_feature,
        maintenance.request_snapshot_changes,
        maintenance.maintenance_backlog,
        maintenance.repeat_faults,
        maintenance.staff_workload_ranking,
        maintenance.repair_cost_outliers,
        maintenance.approx_repair_percentiles,
        routing.stream_route_events,
        payments.stream_upsert_payments,
        rooms.stream_room_history,
        requests.stream_drop_resent_lines,
        requests.stream_maintenance_by_week,
        requests.stream_request_status_changes,
        alerts.stream_requests_during_stays,
        alerts.stream_fault_bursts,
        payment_risk.predict_pending_payment,
        repairs.predict_completion_days,
        repairs.forecast_monthly_requests,
        prices.estimate_room_price,
        fault_clusters.cluster_rooms_by_faults,
    )
}

STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    job.__name__: job
    for job in (
        routing.route_events,
        payments.upsert_payments,
        rooms.keep_room_history,
        requests.drop_resent_lines,
        requests.total_by_week,
        requests.track_status_changes,
        alerts.match_requests_to_stays,
        alerts.detect_bursts,
    )
}


def summary(job: Callable) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())


def sql_definition(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job with default parameters, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
