"""Registry of reports, keyed by name. Each report takes ``(spark, source)`` and returns a DataFrame."""

from fleetlens.analytics import (
    coverage,
    daily_status,
    driving,
    outages,
    usage,
    visibility,
)
from fleetlens.models import driving_styles, forecast, full_loss, long_outage
from fleetlens.plans import backfill, ledger, reports
from fleetlens.quality import analysis_table, events, fleet_keys

REPORTS = {
    report.__name__: report
    for report in (
        reports.visibility_report,
        reports.safety_report,
        ledger.run_windows,
        ledger.pending_runs,
        backfill.pending_company_days,
        daily_status.fleet_members,
        daily_status.last_status_before,
        daily_status.offline_components,
        daily_status.offline_rule_gap,
        daily_status.power_cut_days,
        visibility.calendar_labels,
        visibility.chronic_full_loss,
        visibility.visibility_rollup,
        visibility.weekly_visibility_summary,
        visibility.worst_vehicles,
        visibility.full_loss_streaks,
        visibility.rolling_visibility,
        visibility.company_visibility_anomalies,
        visibility.device_visibility_trend,
        visibility.visibility_by_historic_zone,
        outages.outage_intervals,
        outages.device_reliability,
        outages.concurrent_offline_peak,
        outages.hourly_offline_profile,
        outages.mass_outage_incidents,
        outages.co_outage_groups,
        outages.power_cut_outage_attribution,
        outages.power_cut_durations,
        outages.outage_recovery_curve,
        outages.outage_duration_quantiles,
        coverage.movement_while_offline,
        coverage.dead_zone_regions,
        driving.harsh_driving_scorecard,
        driving.harsh_driving_bursts,
        driving.harsh_driving_heat_map,
        driving.frequent_alarm_addresses,
        driving.harsh_driving_black_spots,
        usage.vehicle_utilization_daily,
        usage.geofence_visits,
        usage.retired_vehicle_activity,
        usage.distinct_reporting_devices,
        fleet_keys.fanout_check,
        fleet_keys.fleet_orphans,
        fleet_keys.registration_duplicates,
        fleet_keys.device_vehicle_groups,
        events.source_event_validation,
        events.source_log_reconciliation,
        events.events_outside_windows,
        events.resent_events,
        events.position_jumps,
        events.silent_devices,
        events.event_attribute_profile,
        analysis_table.loss_history_audit,
        analysis_table.report_coverage,
        full_loss.full_loss_prediction,
        long_outage.long_outage_prediction,
        forecast.company_visibility_forecast,
        driving_styles.driving_style_segments,
    )
}
