"""Registry of the audits and analyses that the CLI can publish, keyed by name. Each reads a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obslake.audits import (
    deliveries,
    documents,
    freshness,
    keys,
    positions,
    previews,
    sensors,
)
from obslake.learning import faults, prediction, profiles
from obslake.plans import history
from obslake.series import climate, hourly
from obslake.sketches import monitoring
from obslake.spatial import agreement, breaks, fields, layout

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        documents.ingest_metrics,
        documents.fetch_hour_coverage,
        documents.observation_faults,
        documents.payload_field_census,
        documents.entry_reconciliation,
        documents.station_feature_lineage,
        previews.ingest_preview,
        previews.backfill_preview,
        freshness.current_conditions_freshness,
        keys.not_null_audit,
        keys.unique_key_audit,
        keys.station_reference_audit,
        positions.station_position_audit,
        deliveries.reading_revisions,
        deliveries.arrival_delays,
        deliveries.clock_faults,
        deliveries.station_completeness,
        deliveries.station_outages,
        sensors.implausible_readings,
        sensors.stuck_sensor_runs,
        sensors.sensor_inventory,
        history.station_history,
        history.enrich_as_of,
        history.replay_latest_by_day,
        hourly.fill_short_gaps,
        hourly.rolling_day_summary,
        hourly.rain_spells,
        hourly.rain_depth_maxima,
        hourly.temperature_anomalies,
        climate.wind_rose,
        climate.daily_wind_vector,
        climate.degree_days,
        climate.monthly_climate_rollup,
        climate.daily_extremes,
        climate.clipped_station_statistics,
        layout.nearest_stations,
        layout.station_groups,
        agreement.neighbour_check,
        agreement.neighbour_correlation,
        fields.daily_temperature_grid,
        fields.rain_systems,
        breaks.sensor_shift_detection,
        breaks.homogenise_temperature_series,
        monitoring.approx_measure_quantiles,
        monitoring.approx_distinct_deliveries,
        monitoring.approx_heavy_stations,
        prediction.temperature_forecast,
        prediction.rain_next_hour,
        prediction.humidity_imputation,
        profiles.station_climate_clusters,
        profiles.daily_cycle_fit,
        faults.sensor_fault_scores,
    )
}

# These reports analyse delivery history, so they need every version of each reading, not just the latest.
DELIVERY_AUDITS = frozenset(
    {
        keys.not_null_audit,
        keys.unique_key_audit,
        deliveries.reading_revisions,
        deliveries.arrival_delays,
        deliveries.clock_faults,
        history.replay_latest_by_day,
        monitoring.approx_distinct_deliveries,
        monitoring.approx_heavy_stations,
    }
)
