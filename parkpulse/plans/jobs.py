"""Named jobs: each takes a session and the folder holding the landed tables
(``wait_files``, ``catalog_files``, ``fetch_log``, ``watchlist`` as Parquet)
and returns its result as a DataFrame.

Jobs that maintain a table write it under a fresh folder of the shared
checkpoint location and return what a reader of that table sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.operators import catalog as cat
from parkpulse.operators import (
    changes, enrich, fetch, flatten, graph, landing, learn, names, observations, payloads, planning, sketches, spatial, summaries, upkeep,
)
from parkpulse.operators.flatten import catalog_parks
from parkpulse.operators.validation import catalog_offences, wait_offences
from parkpulse.plans import collector, incremental, layout, refresh, tables
from parkpulse.schemas import RIDE_WAITS_COLUMNS
from parkpulse.session import configure, ensure_checkpoint_dir, staged, work_root
from parkpulse.sources import bronze
from parkpulse.sources.fetchlog import read_fetch_log
from parkpulse.sources.landed import (
    classified_facts,
    classify_catalog_lines,
    classify_wait_lines,
    read_landed,
    rejected,
    scan_catalog_lines as scan_catalog,
    scan_wait_lines as scan_waits,
    usable,
    versions_as_of,
    with_versions,
)

WAIT_FILES = "wait_files"
CATALOG_FILES = "catalog_files"
FETCH_LOG = "fetch_log"
WATCHLIST = "watchlist"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    ensure_checkpoint_dir(spark)
    return read_landed(spark, f"{folder.rstrip('/')}/{name}.parquet")


def wait_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, WAIT_FILES)


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, CATALOG_FILES)


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_fetch_log(spark, f"{folder.rstrip('/')}/{FETCH_LOG}.parquet")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, WATCHLIST)


def ride_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ride rows computed from the landed waits (not written)."""
    return refresh.silver_ride_rows(wait_lines(spark, folder)).select(*RIDE_WAITS_COLUMNS)


def observed_rides(spark: SparkSession, folder: str) -> DataFrame:
    """State and wait of every ride row, without its names."""
    return flatten.observed_rides(usable(with_versions(wait_lines(spark, folder))))


def _classified_catalog(spark, folder):
    return classify_catalog_lines(catalog_lines(spark, folder))


# ---- scans and silver tables -------------------------------------------------


def scan_wait_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every waits line; visible lines that are not usable are kept aside."""
    facts = staged(classified_facts(classify_wait_lines(wait_lines(spark, folder))), "scan_wait_lines")
    refresh.quarantine(rejected(facts), work_root(spark, "scan_wait_lines"), "queue_times")
    return scan_waits(facts)


def scan_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every catalog line; visible lines that are not usable are kept aside."""
    facts = staged(classified_facts(_classified_catalog(spark, folder)), "scan_catalog_lines")
    refresh.quarantine(rejected(facts), work_root(spark, "scan_catalog_lines"), "parks_metadata")
    return scan_catalog(facts)


def silver_ride_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the ride-waits table; returns the table as written."""
    warehouse = work_root(spark, "silver_ride_waits")
    refresh.refresh_ride_waits(wait_lines(spark, folder), warehouse)
    return refresh.read_ride_waits(spark, warehouse)


def silver_park_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the park-catalog table; returns the table as written."""
    warehouse = work_root(spark, "silver_park_catalog")
    refresh.refresh_park_catalog(catalog_lines(spark, folder), warehouse)
    return refresh.read_park_catalog(spark, warehouse)


def refresh_silver_tables(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = work_root(spark, "refresh_silver_tables")
    return refresh.refresh_silver(wait_lines(spark, folder), catalog_lines(spark, folder), warehouse)


def strict_wait_validation(spark: SparkSession, folder: str) -> DataFrame:
    return wait_offences(with_versions(wait_lines(spark, folder)))


def strict_catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_offences(_classified_catalog(spark, folder))


# ---- catalog -----------------------------------------------------------------


def catalog_park_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.park_counts(_classified_catalog(spark, folder))


def discover_park_ids(spark: SparkSession, folder: str) -> DataFrame:
    classified = _classified_catalog(spark, folder)
    landed = cat.landed_ids(classified).select(
        F.lit("landed").alias("source"), F.lit(None).cast("bigint").alias("run_id"), "region", "snapshot", "seq", "park_id"
    )
    outcomes = fetch.request_outcomes(fetch_log(spark, folder))
    bodies = outcomes.where((F.col("target") == "catalog") & (F.col("status") == "ok")).select(
        F.lit("log").alias("source"), "run_id", "region", F.lit(None).cast("timestamp").alias("snapshot"), "body"
    )
    return landed.unionByName(cat.body_ids(bodies).select("source", "run_id", "region", "snapshot", "seq", "park_id"))


def park_name_index(spark: SparkSession, folder: str) -> DataFrame:
    classified = _classified_catalog(spark, folder)
    return cat.name_index(cat.latest_parks(catalog_parks(usable(classified)), classified))


def lookup_park_by_name(spark: SparkSession, folder: str) -> DataFrame:
    index = park_name_index(spark, folder)
    requests = watchlist(spark, folder).select("watch_id", "park_name")
    return cat.resolve_names(requests, index).select("watch_id", "park_name", "park_id")


def watch_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The parks that were probably meant by watched names that no catalog lists."""
    return names.suggest_names(watchlist(spark, folder), staged(park_name_index(spark, folder), "park_names"))


def first_parks_in_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.first_ids(cat.latest_ids(_classified_catalog(spark, folder)), 5)


def build_request_urls(spark: SparkSession, folder: str) -> DataFrame:
    ids = cat.latest_ids(_classified_catalog(spark, folder))
    return cat.request_urls(ids).select("region", "seq", "park_id", "url")


def park_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return cat.attribute_history(catalog_parks(usable(_classified_catalog(spark, folder))))


def catalog_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return cat.snapshot_diff(_classified_catalog(spark, folder))


def park_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return cat.first_last_seen(cat.landed_ids(_classified_catalog(spark, folder)))


def repeated_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cat.repeated_ids(cat.landed_ids(_classified_catalog(spark, folder)))


def park_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cat.quality_report(catalog_parks(usable(_classified_catalog(spark, folder))))


def park_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    classified = _classified_catalog(spark, folder)
    return cat.name_collisions(cat.latest_parks(catalog_parks(usable(classified)), classified))


# ---- fetch log ---------------------------------------------------------------


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return fetch.request_outcomes(fetch_log(spark, folder)).drop("body")


def fetch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fetch.run_summary(fetch.request_outcomes(fetch_log(spark, folder)))


def run_gate_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return fetch.gate_decisions(fetch.request_outcomes(fetch_log(spark, folder)))


def fetch_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return fetch.error_breakdown(fetch.request_outcomes(fetch_log(spark, folder)))


def park_fetch_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return fetch.park_reliability(fetch.request_outcomes(fetch_log(spark, folder)))


def fetch_concurrency_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fetch.concurrency_profile(fetch_log(spark, folder))


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every fetched catalog as newline-delimited JSON; return its entries."""
    entries = staged(fetch.catalog_entries(fetch.request_outcomes(fetch_log(spark, folder))), "catalog_entries")
    bronze.land_ndjson(fetch.last_write(fetch.catalog_lines(entries)), work_root(spark, "catalog_ingest")).count()
    return entries.select("run_id", "region", "entry_pos", "entry_id", "entry_name", "has_parks_key", "parks_count")


def tag_and_land_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every usable payload, land it as newline-delimited JSON and return its lines."""
    lines = staged(fetch.tag_payloads(fetch.request_outcomes(fetch_log(spark, folder))), "tagged_payloads")
    bronze.land_ndjson(lines, work_root(spark, "tag_and_land_payloads")).count()
    return lines.select("file_path", "line_no", "request_id", "park_id", "line")


# ---- landing inventory ---------------------------------------------------------


def _both_sources(spark, folder):
    return wait_lines(spark, folder).unionByName(catalog_lines(spark, folder))


def latest_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_versions(_both_sources(spark, folder))


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.late_versions(_both_sources(spark, folder))


def bronze_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return landing.partition_inventory(_both_sources(spark, folder))


def snapshot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return landing.snapshot_completeness(landing.waits_files(wait_lines(spark, folder)))


def orphan_wait_parks(spark: SparkSession, folder: str) -> DataFrame:
    files = landing.waits_files(wait_lines(spark, folder))
    return landing.orphan_parks(files, cat.landed_ids(_classified_catalog(spark, folder)))


def catalog_parks_without_waits(spark: SparkSession, folder: str) -> DataFrame:
    ids = cat.latest_ids(_classified_catalog(spark, folder))
    return landing.parks_without_waits(ids, wait_lines(spark, folder))


def landed_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and JSON type ever landed, to notice changes of the API's payloads."""
    columns = ["file_path", "line_id", "snapshot_ts", "visible", "status", "doc"]
    waits = classify_wait_lines(wait_lines(spark, folder)).select(*columns)
    return payloads.field_inventory(waits.unionByName(_classified_catalog(spark, folder).select(*columns)))


# ---- ride-wait analytics -------------------------------------------------------


def ride_observation_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.dedup_observations(ride_rows(spark, folder))


def duplicate_ride_elements(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.duplicate_elements(ride_rows(spark, folder))


def stale_ride_updates(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.stale_updates(ride_rows(spark, folder))


def current_wait_board(spark: SparkSession, folder: str) -> DataFrame:
    return observations.current_board(observed_rides(spark, folder))


def watchlist_current_waits(spark: SparkSession, folder: str) -> DataFrame:
    resolved = lookup_park_by_name(spark, folder).where(F.col("park_id").isNotNull())
    board = current_wait_board(spark, folder)
    return resolved.select("watch_id", "park_id").join(board, "park_id").select(
        "watch_id", "park_id", "ride_id", "timestamp", "is_open", "wait_time", "wait_time_category"
    )


def _enriched(spark, folder):
    parks = catalog_parks(usable(_classified_catalog(spark, folder)))
    return enrich.with_park_attributes(ride_rows(spark, folder), parks)


def waits_with_park_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder).select(
        "timestamp", "park_id", "ride_id", "wait_time", "wait_time_category",
        "park_name", "country", "timezone", "catalog_loaded_at",
    )


def continent_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.continent_rollup(_enriched(spark, folder))


def park_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.category_cube(_enriched(spark, folder))


def _zones(spark, folder):
    classified = _classified_catalog(spark, folder)
    return enrich.park_zones(cat.latest_parks(catalog_parks(usable(classified)), classified))


def _local_rows(spark, folder):
    return enrich.local_hour_rows(ride_rows(spark, folder), _zones(spark, folder))


def hourly_wait_profile(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.hourly_profile(_local_rows(spark, folder))


def peak_hour_per_park(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.peak_hours(_local_rows(spark, folder))


def visit_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each park, when to queue for its ten most popular rides."""
    return planning.visit_plans(_local_rows(spark, folder))


def approx_ride_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.wait_quantiles(ride_rows(spark, folder))


def approx_distinct_rides_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.distinct_rides_per_day(ride_rows(spark, folder))


def rides_run_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rides that ran in the day, week and four weeks up to each date."""
    summaries_of_days = staged(sketches.daily_rides(ride_rows(spark, folder)), "daily_rides")
    return sketches.rides_per_period(summaries_of_days)


def stratified_wait_sample(spark: SparkSession, folder: str) -> DataFrame:
    rows = refresh.silver_ride_rows(wait_lines(spark, folder))
    return summaries.stratified_sample(rows, per_group=100, seed=7).select(*RIDE_WAITS_COLUMNS)


def park_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.park_daily_summary(ride_rows(spark, folder))


def daily_park_wait_rank(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_rank(park_daily_summary(spark, folder))


def category_share_by_park_day(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.category_share(ride_rows(spark, folder))


def land_wait_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.land_summary(ride_rows(spark, folder))


def top_waits_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_waits(ride_rows(spark, folder), k=10)


def ride_name_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.canonical_names(ride_rows(spark, folder))


def ride_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return observations.status_changes(observations.observations(observed_rides(spark, folder)))


def ride_downtime_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return observations.downtime_intervals(observations.observations(observed_rides(spark, folder)))


def park_operating_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Daily opening and closing of each park, derived from its rides."""
    return upkeep.operating_hours(observations.observations(observed_rides(spark, folder)), _zones(spark, folder))


def ride_reliability_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each ride was available while its park operated, and its downtimes."""
    return upkeep.reliability(observations.observations(observed_rides(spark, folder)))


def breakdown_spillover(spark: SparkSession, folder: str) -> DataFrame:
    """Longer waits at a park's other rides while one of them is down."""
    return upkeep.breakdown_spillover(observations.observations(observed_rides(spark, folder)))


def ride_wait_rolling_average(spark: SparkSession, folder: str) -> DataFrame:
    return observations.rolling_average(observations.observations(observed_rides(spark, folder)))


def regular_wait_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride's state and wait at even five-minute ticks."""
    return observations.regular_series(observations.observations(observed_rides(spark, folder)))


def wait_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return observations.wait_anomalies(observations.observations(observed_rides(spark, folder)))


# ---- incremental maintenance ---------------------------------------------------


def ride_waits_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each landed file version adds to the ride-waits table or withdraws."""
    return changes.ride_waits_changes(wait_lines(spark, folder))


def _table_as_of_cutoff(spark, folder, name):
    """A ride-waits table built from the landing log as it stood at the check
    cutoff (80% of the way through the landing times), standing in for the
    table a scheduled job would already have."""
    lines = wait_lines(spark, folder)
    cutoff = incremental.cutoff_at(lines)
    warehouse = work_root(spark, name)
    refresh.refresh_ride_waits(versions_as_of(lines, cutoff), warehouse, keep_rejects=False)
    return lines, warehouse


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    _, warehouse = _table_as_of_cutoff(spark, folder, "high_watermark")
    mark = incremental.wait_watermark(spark, warehouse)
    return spark.createDataFrame([(mark,)], "watermark TIMESTAMP")


def incremental_bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    lines, warehouse = _table_as_of_cutoff(spark, folder, "incremental_bronze_scan")
    mark = incremental.wait_watermark(spark, warehouse)
    return incremental.incremental_scan(lines, mark).select("line_id", "file_path", "snapshot_ts")


def merge_wait_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    lines, warehouse = _table_as_of_cutoff(spark, folder, "merge_wait_snapshots")
    mark = incremental.wait_watermark(spark, warehouse)
    incremental.merge_waits(spark, warehouse, incremental.incremental_scan(lines, mark))
    return refresh.read_ride_waits(spark, warehouse)


def incremental_wait_refresh(spark: SparkSession, folder: str) -> DataFrame:
    lines, warehouse = _table_as_of_cutoff(spark, folder, "incremental_wait_refresh")
    incremental.refresh_waits_incremental(lines, warehouse)
    return refresh.read_ride_waits(spark, warehouse)


def incremental_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    lines = catalog_lines(spark, folder)
    cutoff = incremental.cutoff_at(lines)
    warehouse = work_root(spark, "incremental_catalog_refresh")
    refresh.refresh_park_catalog(versions_as_of(lines, cutoff), warehouse, keep_rejects=False)
    incremental.refresh_catalog_incremental(lines, warehouse)
    return refresh.read_park_catalog(spark, warehouse)


def incremental_vs_full_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.reconcile(ride_rows(spark, folder), incremental_wait_refresh(spark, folder))


def backfill_silver_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the first through the last date present over a full-refresh table."""
    lines = wait_lines(spark, folder)
    warehouse = work_root(spark, "backfill_silver_dates")
    refresh.refresh_ride_waits(lines, warehouse, keep_rejects=False)
    present = tables.dates(spark, refresh.waits_root(warehouse))
    if present:
        first, last = dt.date.fromisoformat(present[0]), dt.date.fromisoformat(present[-1])
        incremental.backfill_waits(lines, warehouse, first, last)
    return refresh.read_ride_waits(spark, warehouse)


def ride_history_layout(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """Store the ride history for lookups by park and by hour, and measure them."""
    path = f"{work_root(spark, 'ride_history_layout')}/table"
    layout.write_layout(staged(ride_rows(spark, folder), "ride_history"), path, ("park_id", "timestamp"), files)
    return layout.ride_lookups(spark.read.parquet(path))


# ---- bronze storage --------------------------------------------------------------


def compact_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact both landed sources; returns what a reader of the compacted store sees."""
    root = work_root(spark, "compact_bronze_files")
    bronze.compact(_both_sources(spark, folder), root)
    return bronze.read_compacted(spark, root).select("file_path", "line_no", "line")


def collector_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logged collector runs over the landed history."""
    base = work_root(spark, "collector_run_end_to_end")
    return collector.replay_runs(
        fetch_log(spark, folder), wait_lines(spark, folder), catalog_lines(spark, folder),
        f"{base}/warehouse", f"{base}/landing",
    )


def company_park_components(spark: SparkSession, folder: str) -> DataFrame:
    parks = catalog_parks(usable(_classified_catalog(spark, folder)))
    return graph.components(parks)


def nearest_park(spark: SparkSession, folder: str) -> DataFrame:
    """Closest other park among the latest catalogs' usable locations."""
    classified = _classified_catalog(spark, folder)
    latest = cat.latest_parks(catalog_parks(usable(classified)), classified)
    lat, lon = F.col("latitude"), F.col("longitude")
    usable_spots = latest.where(
        F.col("park_id").isNotNull() & lat.isNotNull() & lon.isNotNull()
        & lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    )
    first = usable_spots.groupBy("park_id").agg(
        F.min_by(F.struct("latitude", "longitude"), F.struct("region", "line_no", "park_pos")).alias("p")
    ).select("park_id", "p.latitude", "p.longitude")
    return spatial.nearest(first)


# ---- learning ------------------------------------------------------------------------


def wait_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on all but the last day of observed waits, store the model, forecast the last day."""
    # Fitting reads the waits again and again; each time would parse all landed lines.
    obs = staged(observations.observations(observed_rides(spark, folder)).where(F.col("wait").isNotNull()), "observed_waits")
    train, test = learn.split_last_day(obs)
    curve, levels = learn.fit_wait_forecast(train)
    path = f"{work_root(spark, 'wait_time_forecast')}/model"
    curve.write.mode("errorifexists").parquet(f"{path}/curve")
    levels.write.mode("errorifexists").parquet(f"{path}/levels")
    return learn.predict_wait(spark.read.parquet(f"{path}/curve"), spark.read.parquet(f"{path}/levels"), test)


def ride_closure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Fit closure rates on all but the last day of (open, next) pairs; score the last day."""
    # Each level of the model reads the pairs; each time would parse all landed lines.
    pairs = staged(learn.closure_pairs(observations.observations(observed_rides(spark, folder))), "closure_pairs")
    train, test = learn.split_last_day(pairs)
    model = learn.fit_closure(train)
    path = f"{work_root(spark, 'ride_closure_risk')}/model"
    model.write.mode("errorifexists").parquet(path)
    return learn.predict_closure(spark.read.parquet(path), test)


def park_wait_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    # Clustering reads the vectors again and again; each time would parse all landed lines.
    vectors = staged(learn.profile_vectors(_local_rows(spark, folder)), "park_profiles")
    return learn.cluster_parks(vectors)[0]
