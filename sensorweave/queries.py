"""Registry of all queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from sensorweave.plans.equipment.activity import approx_active_series
from sensorweave.plans.equipment.daily_report import cross_store_daily_report
from sensorweave.plans.equipment.inventory import (
    chain_join,
    constraint_semi_join,
    sensor_property_table,
    star_join,
)
from sensorweave.plans.equipment.limits import limit_breaches
from sensorweave.plans.equipment.loggers import (
    equipment_weather_asof,
    federated_pattern_query,
    graph_series_join,
    hierarchy_series_rollup,
    series_link_audit,
    series_pivot,
    series_rollup,
)
from sensorweave.plans.equipment.topology import (
    equipment_ancestors,
    linked_station_correlation,
    relay_hops_to_gateway,
    relay_networks,
    relay_outage_impact,
)
from sensorweave.plans.equipment.upkeep import (
    approx_graph_profile,
    expand_prefix,
    graph_merge,
    inverse_edge_check,
    ontology_inference,
    ontology_type_check,
    same_as_merge,
)
from sensorweave.plans.forecasts.accuracy import (
    forecast_error_by_lead,
    forecast_revisions,
)
from sensorweave.plans.forecasts.incremental import (
    forecast_incremental_load,
    measurement_upsert,
)
from sensorweave.plans.forecasts.ingest import (
    forecast_document_check,
    forecast_ingest,
    forecast_steps,
    ingest_counts,
)
from sensorweave.plans.forecasts.report import forecast_to_coastal_report
from sensorweave.plans.models.anomalies import equipment_anomaly_scores
from sensorweave.plans.models.climate import (
    climate_clusters,
    station_type_classifier,
    temperature_lapse_model,
)
from sensorweave.plans.models.forecast_bias import forecast_bias_correction
from sensorweave.plans.models.wind import wind_speed_imputation
from sensorweave.plans.readings.over_time import (
    frost_spells,
    hourly_resample,
    rolling_temperature,
    series_compression,
    time_weighted_daily,
)
from sensorweave.plans.readings.quality import (
    peer_temperature_outliers,
    reading_conflicts,
    reading_gaps,
    station_coverage,
    stuck_sensors,
)
from sensorweave.plans.readings.regional import (
    approx_reading_quantiles,
    context_cube,
    municipality_daily_weather,
    wet_and_windy_readings,
    windiest_per_municipality,
)
from sensorweave.plans.readings.summaries import (
    approx_busiest_stations,
    first_readings,
    measurement_summary,
    station_stats,
    warmest_stations,
)
from sensorweave.plans.retail.customers import custom_domain_stats, template_expand
from sensorweave.plans.retail.orders import declared_domain_report
from sensorweave.plans.stations.deliveries import (
    station_csv_load,
    station_register_upsert,
)
from sensorweave.plans.stations.graph_jobs import (
    graph_size,
    station_graph_build,
    station_graph_refresh,
    template_check,
    turtle_export,
)
from sensorweave.plans.stations.inspection import (
    category_label_triples,
    class_members,
    measurand_series,
    sensor_triples,
    series_link_triples,
    station_nodes,
    station_sensors,
)
from sensorweave.plans.stations.register import nearest_stations, request_urls
from sensorweave.streaming.forecasts import (
    stream_forecast_ingest,
    stream_latest_forecast,
)
from sensorweave.streaming.links import stream_series_links
from sensorweave.streaming.loggers import (
    stream_point_upsert,
    stream_power_join,
    stream_voltage_alarms,
)
from sensorweave.streaming.weather import (
    stream_coastal_hourly,
    stream_sliding_wind,
    stream_wind_episodes,
)

__all__ = sorted(name for name, query in globals().items() if callable(query))
