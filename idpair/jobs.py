"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from idpair.dimensions.carriers import id_carrier_bridge
from idpair.dimensions.handsets import device_catalog
from idpair.dimensions.homes import home_locations_unified
from idpair.dimensions.households import household_area_lookup, household_member_rows
from idpair.estimates.heavy_ids import approx_heavy_ids
from idpair.estimates.price_spread import approx_price_quantiles
from idpair.estimates.reach import approx_carrier_reach, approx_list_carrier_overlap
from idpair.estimates.sampling import dashboard_sample
from idpair.estimates.weighting import panel_weights
from idpair.identity.clusters import identity_clusters
from idpair.identity.home_distance import link_home_distance
from idpair.identity.succession import current_id_resolution
from idpair.maintenance.band_history import affluence_history
from idpair.maintenance.corrections import pair_corrections_merge
from idpair.maintenance.current_profiles import telco_profile_upsert
from idpair.maintenance.intake import pair_intake_quarantine
from idpair.maintenance.late_months import late_month_refresh
from idpair.models.affluence import affluence_imputation
from idpair.models.false_links import false_link_scores
from idpair.models.lookalikes import lifestage_lookalikes
from idpair.models.next_price import new_price_model
from idpair.models.next_vendor import next_vendor_model
from idpair.models.propensity import switch_propensity
from idpair.models.segments import area_segments
from idpair.models.successors import successor_id_matching
from idpair.plans.aligned import flat_pairs_by_row, wide_table_month_aligned
from idpair.plans.editions import edition_diff
from idpair.plans.forecast import output_size_forecast
from idpair.plans.point_in_time import enrich_as_of
from idpair.plans.runner import run_markets_with_restart
from idpair.plans.size_guard import wide_table_size_guard
from idpair.plans.staging import (
    stage_affluence_months,
    stage_lifestage_lists,
    stage_telco_months,
)
from idpair.plans.variants import (
    flat_pairs_by_id,
    pairs_with_sources,
    wide_table_own_rows,
    wide_table_weighted,
)
from idpair.plans.wide_table import (
    wide_table_my_month,
    wide_table_my_quarter,
    wide_table_th_quarter,
)
from idpair.quality.distributions import attribute_drift
from idpair.quality.geohashes import home_geohash_check
from idpair.quality.keys import enrichment_coverage, source_key_profile
from idpair.reports.audiences import lost_owner_lists
from idpair.reports.carriers import (
    carrier_changes,
    carrier_switch_rate,
    carrier_vendor_mix,
)
from idpair.reports.demographics import demographic_cube
from idpair.reports.geography import cell_catchment, geohash_heat_map, region_rollup
from idpair.reports.handsets import handset_age_at_switch, top_next_models
from idpair.reports.households import household_switching
from idpair.reports.lifestages import lifestage_overlap, lifestage_vendor_affinity
from idpair.reports.long_run import model_long_run_share
from idpair.reports.masking import masked_switch_export
from idpair.reports.measures import dashboard_measures
from idpair.reports.platforms import platform_os_migration
from idpair.reports.prices import price_moves_by_affluence
from idpair.reports.retention import new_id_retention, replacement_survival
from idpair.reports.rules import switch_rules
from idpair.reports.vendors import vendor_flow_matrix, vendor_gain_loss
from idpair.streaming.confirmation import stream_pair_telco_match
from idpair.streaming.enrichment import stream_enriched_pairs
from idpair.streaming.ingest import stream_pair_ingest
from idpair.streaming.spells import stream_id_activity
from idpair.streaming.vendor_windows import stream_vendor_flows

Job = Callable[..., DataFrame]

_ORDERED_JOBS: tuple[Job, ...] = (
    # Wide tables
    wide_table_my_month,
    wide_table_my_quarter,
    wide_table_th_quarter,
    run_markets_with_restart,
    output_size_forecast,
    wide_table_size_guard,
    edition_diff,
    wide_table_weighted,
    wide_table_own_rows,
    wide_table_month_aligned,
    flat_pairs_by_row,
    flat_pairs_by_id,
    pairs_with_sources,
    enrich_as_of,
    stage_telco_months,
    stage_affluence_months,
    stage_lifestage_lists,
    # Table maintenance
    pair_intake_quarantine,
    pair_corrections_merge,
    late_month_refresh,
    telco_profile_upsert,
    affluence_history,
    # Source data quality
    source_key_profile,
    enrichment_coverage,
    attribute_drift,
    home_geohash_check,
    # Dimensions
    household_member_rows,
    household_area_lookup,
    id_carrier_bridge,
    home_locations_unified,
    device_catalog,
    # Reports
    dashboard_measures,
    vendor_flow_matrix,
    vendor_gain_loss,
    platform_os_migration,
    top_next_models,
    model_long_run_share,
    price_moves_by_affluence,
    handset_age_at_switch,
    replacement_survival,
    new_id_retention,
    switch_rules,
    carrier_vendor_mix,
    carrier_changes,
    carrier_switch_rate,
    demographic_cube,
    lifestage_vendor_affinity,
    lifestage_overlap,
    region_rollup,
    geohash_heat_map,
    cell_catchment,
    household_switching,
    lost_owner_lists,
    masked_switch_export,
    # Identity
    identity_clusters,
    current_id_resolution,
    link_home_distance,
    # Streaming
    stream_pair_ingest,
    stream_enriched_pairs,
    stream_vendor_flows,
    stream_pair_telco_match,
    stream_id_activity,
    # Estimates
    panel_weights,
    approx_carrier_reach,
    approx_price_quantiles,
    approx_heavy_ids,
    approx_list_carrier_overlap,
    dashboard_sample,
    # Models
    switch_propensity,
    next_vendor_model,
    new_price_model,
    affluence_imputation,
    lifestage_lookalikes,
    area_segments,
    false_link_scores,
    successor_id_matching,
)

JOBS = {job.__name__: job for job in _ORDERED_JOBS}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring, without double backticks."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
