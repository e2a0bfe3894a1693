"""Ready-to-run jobs: each takes a session and the folder of landing tables.

Every function here reads the Parquet landing tables under ``base`` (named
``shop_orders``, ``order_lines``, ``payments``, ``feedback``, ``shoppers``,
``merchants``, ``products``, ``web_sessions``, ``api_responses`` and
``score_requests``) and returns a DataFrame. Jobs that write tables put them
in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import os

from emporion.context import prepare_session, run_folder, shared_root
from emporion.plans import (
    api_direct, audit, cleaning, customers, drift, history, intent, loads, profile, quality, reconcile, refresh, reports, retraining, sessions,
    staging_rules, tables,
)
from emporion.plans.warehouse import Sources, Warehouse
from emporion.sources import api
from emporion.sources.landing import landed_before, read_table
from emporion.sources.store import TableStore, read_parts
from emporion.specs import LANDING_COLUMNS, COMMERCE, FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, USERS

# Spark SQL texts, one per warehouse table, used by the SQL-driven refresh.
WAREHOUSE_TEXTS = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans", "warehouse_texts")


def warehouse_of(spark: SparkSession, base: str) -> Warehouse:
    prepare_session(spark)
    return Warehouse.plan(Sources.read(spark, base))


# Warehouse tables ---------------------------------------------------------

def dim_users(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).dim_users


def dim_sellers(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).dim_sellers


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).dim_products


def dim_orders(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).dim_orders


def dim_feedback(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).dim_feedback


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).dim_time


def payment_mapping(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).payment_mapping


def dim_payments(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).dim_payments


def fact_sales(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_of(spark, base).fact_sales


# Reports ------------------------------------------------------------------

def v_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_kpis(warehouse_of(spark, base))


def v_orders_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_orders_by_month(warehouse_of(spark, base))


def v_orders_by_season(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_orders_by_season(warehouse_of(spark, base))


def v_orders_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_orders_by_hour(warehouse_of(spark, base))


def v_payment_preferences(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_payment_preferences(warehouse_of(spark, base))


def v_avg_installments(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_avg_installments(warehouse_of(spark, base))


def v_avg_installments_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_avg_installments_by_type(warehouse_of(spark, base))


def v_purchases_by_state(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_purchases_by_state(warehouse_of(spark, base))


def v_routes_traffic(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_routes_traffic(warehouse_of(spark, base))


def v_routes_delay(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_routes_delay(warehouse_of(spark, base))


def late_deliveries_by_seller(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_deliveries_by_seller(warehouse_of(spark, base))


def reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    return reconcile.reconcile_payments(Sources.read(spark, base))


def load_history(spark: SparkSession, base: str) -> DataFrame:
    """Run the seven file loads, then sum up the outcomes they have on record by table and day."""
    store = _store(spark, "load_history")
    for spec in COMMERCE:
        loads.continue_files(read_table(spark, base, spec.landing), spec, store)
    return audit.load_history(store.table(audit.HISTORY))


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    return customers.bought_together(warehouse_of(spark, base).sold_items)


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_cohorts(warehouse_of(spark, base))


def customer_address_history(spark: SparkSession, base: str) -> DataFrame:
    return history.address_history(_landing(spark, base, USERS.landing))


def redelivery_changes(spark: SparkSession, base: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [history.redelivery_changes(_landing(spark, base, s.landing), s) for s in COMMERCE])


def v_late_orders(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_late_orders(warehouse_of(spark, base))


def v_delay_feedback_corr(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_delay_feedback_corr(warehouse_of(spark, base))


def v_avg_shipping_time_by_state(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_avg_shipping_time_by_state(warehouse_of(spark, base))


def v_avg_shipping_time_by_route(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_avg_shipping_time_by_route(warehouse_of(spark, base))


def v_avg_eta_vs_actual_diff(spark: SparkSession, base: str) -> DataFrame:
    return reports.v_avg_eta_vs_actual_diff(warehouse_of(spark, base))


# Cleaning and fingerprints ------------------------------------------------

def _landing(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base, name)


def clean_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.timestamps_by_profile(_landing(spark, base, "shop_orders"))


def clean_int(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.installments_as_int(_landing(spark, base, "payments"))


def clean_float(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.payment_value_as_double(_landing(spark, base, "payments"))


def clean_keys(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.stored_feedback_keys(_landing(spark, base, "feedback"))


def hash_content(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.feedback_content_hash(_landing(spark, base, "feedback"))


def hash_key_salted(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.order_line_key_hashes(_landing(spark, base, "order_lines"))


def hash_key_stable(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.session_hashes(_landing(spark, base, "web_sessions"))


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.conform_products(_landing(spark, base, "products"))


# Delivery audits ----------------------------------------------------------

def _commerce_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {s.landing: _landing(spark, base, s.landing) for s in COMMERCE}


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    return audit.constraint_violations(_commerce_tables(spark, base), list(COMMERCE))


def skip_processed_files(spark: SparkSession, base: str) -> DataFrame:
    return audit.processed_files(_commerce_tables(spark, base), list(COMMERCE))


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    return audit.load_counts(_commerce_tables(spark, base), list(COMMERCE))


# Staged-load rules at a landing cutoff ------------------------------------

def split_new_duplicate(spark: SparkSession, base: str) -> DataFrame:
    return staging_rules.session_dispositions(_landing(spark, base, "web_sessions"))


def dedup_in_batch(spark: SparkSession, base: str) -> DataFrame:
    return staging_rules.session_repeats_in_delivery(_landing(spark, base, "web_sessions"))


def promote_not_exists(spark: SparkSession, base: str) -> DataFrame:
    return staging_rules.promoted_orders(_landing(spark, base, "shop_orders"))


def promote_insert_ignore(spark: SparkSession, base: str) -> DataFrame:
    return staging_rules.promoted_order_lines(_landing(spark, base, "order_lines"))


def archive_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return staging_rules.archived_order_lines(_landing(spark, base, "order_lines"))


def parse_api_bodies(spark: SparkSession, base: str) -> DataFrame:
    return api.body_summary(_landing(spark, base, "api_responses"))


# Loads --------------------------------------------------------------------

def _store(spark: SparkSession, job: str) -> TableStore:
    prepare_session(spark)
    return TableStore(spark, run_folder(spark, job))


def _file_load(spark: SparkSession, base: str, spec) -> DataFrame:
    store = _store(spark, f"load_{spec.name}_files")
    return loads.load_files(read_table(spark, base, spec.landing), spec, store).final


def load_order_files(spark: SparkSession, base: str) -> DataFrame:
    return _file_load(spark, base, ORDERS)


def load_order_item_files(spark: SparkSession, base: str) -> DataFrame:
    return _file_load(spark, base, ORDER_ITEMS)


def load_payment_files(spark: SparkSession, base: str) -> DataFrame:
    return _file_load(spark, base, PAYMENTS)


def load_product_files(spark: SparkSession, base: str) -> DataFrame:
    return _file_load(spark, base, PRODUCTS)


def load_seller_files(spark: SparkSession, base: str) -> DataFrame:
    return _file_load(spark, base, SELLERS)


def load_user_files(spark: SparkSession, base: str) -> DataFrame:
    return _file_load(spark, base, USERS)


def load_feedback_files(spark: SparkSession, base: str) -> DataFrame:
    return _file_load(spark, base, FEEDBACK)


def continue_file_loads(spark: SparkSession, base: str, until: tuple[str | None, ...] = ("2017-07-01", "2018-01-01", None, None)) -> DataFrame:
    """Catch up on landed deliveries in several runs over the same tables.

    Each run is given what had landed before its date (None: everything) and
    loads what is new. One row per run and table: deliveries handled by outcome,
    and the rows of its final and archive tables.
    """
    store, found = _store(spark, "continue_file_loads"), []
    for run, end in enumerate(until, 1):
        for spec in COMMERCE:
            raw = read_table(spark, base, spec.landing)
            result = loads.continue_files(landed_before(raw, end), spec, store)
            counts = result.counts.agg(F.count_if(~F.col("skipped") & ~F.col("failed")), F.count_if("skipped"), F.count_if("failed")).first()
            found.append((run, spec.landing, *counts, result.final.count(), result.archive.count()))
    return spark.createDataFrame(
        found, "run int, table_name string, loaded bigint, skipped bigint, failed bigint, final_rows bigint, archive_rows bigint")


def sink_create(spark: SparkSession, base: str) -> DataFrame:
    """Declare all tables, fill them by the loads and a refresh, and describe them; declaring them again changes nothing."""
    store = _store(spark, "sink_create")
    tables.create_tables(store)
    for spec in COMMERCE:
        loads.continue_files(read_table(spark, base, spec.landing), spec, store)
    loads.load_sessions(read_table(spark, base, "web_sessions"), store)
    refresh.warehouse_refresh(Sources.read(spark, base), store)
    tables.create_tables(store)
    return tables.describe_tables(store)


def src_table(spark: SparkSession, base: str) -> DataFrame:
    """Read the stored sessions in ten ranges of related product pages and sum up each."""
    store = _store(spark, "src_table")
    loads.load_sessions(read_table(spark, base, "web_sessions"), store)
    return tables.part_summary(read_parts(store.table("sessions_final"), "ProductRelated", 0, 100, 10), "ProductRelated", 10)


def load_sessions(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "load_sessions")
    return loads.load_sessions(read_table(spark, base, "web_sessions"), store).final


def load_api_direct(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "load_api_direct")
    return api_direct.load_direct(spark, read_table(spark, base, "api_responses"), store)


def load_api_staged_orders(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "load_api_staged_orders")
    records = api.records_of(read_table(spark, base, "api_responses"), ORDERS)
    return loads.staged_api_load(records, ORDERS, "us", "order_id", store).final


def load_api_staged_feedback(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "load_api_staged_feedback")
    records = api.records_of(read_table(spark, base, "api_responses"), FEEDBACK)
    return loads.staged_api_load(records, FEEDBACK, "iso_us_trim", "feedback_id", store).final


# Refreshes ----------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "warehouse_refresh")
    return refresh.warehouse_refresh(Sources.read(spark, base), store)


def warehouse_quality(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the warehouse whatever its keys are like, then report their violations."""
    store = _store(spark, "warehouse_quality")
    refresh.warehouse_refresh(Sources.read(spark, base), store, checked=False)
    return quality.warehouse_quality(store)


def warehouse_versions(spark: SparkSession, base: str, until: tuple[str | None, ...] = ("2017-07-01", "2018-01-01", None)) -> DataFrame:
    """Refresh the warehouse from what had landed before each date (None: everything) and report what each version changed."""
    store, src = _store(spark, "warehouse_versions"), Sources.read(spark, base)
    for end in until:
        refresh.warehouse_refresh(Sources(**{name: landed_before(raw, end) for name, raw in vars(src).items()}), store)
    return quality.version_changes(store)


def warehouse_from_sql(spark: SparkSession, base: str) -> DataFrame:
    """The SQL-driven refresh with the package's own table texts."""
    store = _store(spark, "warehouse_from_sql")
    return refresh.warehouse_from_sql(spark, Sources.read(spark, base), WAREHOUSE_TEXTS, store)


def publish_report_views(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "publish_report_views")
    refresh.warehouse_refresh(Sources.read(spark, base), store)
    return refresh.publish_reports(store)


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "nightly_refresh")
    return refresh.nightly_refresh(spark, Sources.read(spark, base), store)


# Session profiles ---------------------------------------------------------

def _sessions(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    return sessions.distinct_sessions(sessions.read_sessions(spark, base)).select(*sessions.SESSION_COLUMNS)


def profile_overview(spark: SparkSession, base: str) -> DataFrame:
    return profile.overview(_sessions(spark, base))


def profile_nulls(spark: SparkSession, base: str) -> DataFrame:
    return profile.nulls(_sessions(spark, base))


def profile_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe(_sessions(spark, base))


def profile_column_roles(spark: SparkSession, base: str) -> DataFrame:
    return profile.column_roles(sessions.typed_sessions(sessions.read_sessions(spark, base)))


def profile_class_balance(spark: SparkSession, base: str) -> DataFrame:
    return profile.class_balance(_sessions(spark, base))


def profile_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_counts(_sessions(spark, base))


def profile_by_class(spark: SparkSession, base: str) -> DataFrame:
    return profile.by_class(_sessions(spark, base))


def profile_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profile.histogram(_sessions(spark, base))


def profile_density(spark: SparkSession, base: str) -> DataFrame:
    return profile.density(_sessions(spark, base))


def profile_pairs(spark: SparkSession, base: str) -> DataFrame:
    return profile.pairs(_sessions(spark, base))


def profile_correlation(spark: SparkSession, base: str) -> DataFrame:
    return profile.correlation(_sessions(spark, base))


def drop_collinear(spark: SparkSession, base: str) -> DataFrame:
    return profile.drop_collinear(_sessions(spark, base))


def profile_box(spark: SparkSession, base: str) -> DataFrame:
    return profile.box(_sessions(spark, base))


def profile_outliers(spark: SparkSession, base: str) -> DataFrame:
    return profile.outliers(_sessions(spark, base))


def profile_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile.approx_quartiles(_sessions(spark, base))


def session_profile_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the nine profile tables of one session snapshot; name and rows each."""
    store = _store(spark, "session_profile_report")
    snapshot = store.write(_sessions(spark, base), "sessions_snapshot")
    counts = [(name, store.write(make(snapshot), name).count()) for name, make in profile.REPORT.items()]
    return spark.createDataFrame(counts, "name string, rows bigint")


# Purchase-intent models ---------------------------------------------------

def _prepared(spark: SparkSession, base: str) -> intent.Prepared:
    prepare_session(spark)
    shared_root(spark)
    return intent.prepare(sessions.read_sessions(spark, base))


def ml_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    shared_root(spark)
    split = intent.stratified_split(intent.labelled_sessions(sessions.read_sessions(spark, base)))
    return split.select(*LANDING_COLUMNS, "y", "split")


def ml_label_encode(spark: SparkSession, base: str) -> DataFrame:
    raw = _landing(spark, base, "web_sessions")
    return raw.select(*LANDING_COLUMNS, F.col("Revenue").alias("revenue"), sessions.label_of(F.col("Revenue")).alias("y"))


def ml_standard_scale(spark: SparkSession, base: str) -> DataFrame:
    prepare_session(spark)
    shared_root(spark)
    return intent.standard_scaled(sessions.read_sessions(spark, base))


def ml_one_hot(spark: SparkSession, base: str) -> DataFrame:
    return intent.one_hot_positions(_prepared(spark, base))


def ml_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return intent.feature_vectors(_prepared(spark, base))


def ml_logistic(spark: SparkSession, base: str) -> DataFrame:
    return intent.fit_predict(_prepared(spark, base), "logistic_regression")


def ml_svm(spark: SparkSession, base: str) -> DataFrame:
    return intent.fit_predict(_prepared(spark, base), "rbf_svm")


def ml_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    return intent.fit_predict(_prepared(spark, base), "decision_tree")


def ml_random_forest(spark: SparkSession, base: str) -> DataFrame:
    return intent.fit_predict(_prepared(spark, base), "random_forest")


def ml_gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    return intent.fit_predict(_prepared(spark, base), "gradient_boosting")


def ml_mlp(spark: SparkSession, base: str) -> DataFrame:
    return intent.fit_predict(_prepared(spark, base), "neural_network")


def ml_metrics(spark: SparkSession, base: str) -> DataFrame:
    return intent.classification_report(intent.fit_predict(_prepared(spark, base), "gradient_boosting"))


def ml_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return intent.compare_models(_prepared(spark, base))


def ml_smote(spark: SparkSession, base: str) -> DataFrame:
    return intent.smote(_prepared(spark, base))


def ml_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return intent.feature_importance(_prepared(spark, base))


def _stored_model(spark: SparkSession, base: str, job: str) -> tuple[intent.Prepared, str]:
    prepared = _prepared(spark, base)
    path = f"{run_folder(spark, job)}/purchase_intent_model"
    intent.fit_scoring_model(prepared).write().overwrite().save(path)
    return prepared, path


def ml_model_store(spark: SparkSession, base: str) -> DataFrame:
    """Save the fitted preparation and model to one path, reload it, score the test part."""
    prepared, path = _stored_model(spark, base, "ml_model_store")
    reloaded = PipelineModel.load(path)
    test = prepared.data.filter(F.col("split") == "test").select(*LANDING_COLUMNS, "y", *sessions.SESSION_COLUMNS)
    return intent._predictions(reloaded.transform(test))


def ml_score(spark: SparkSession, base: str) -> DataFrame:
    """Score every prediction request with the stored model, loaded once."""
    _, path = _stored_model(spark, base, "ml_score")
    model = PipelineModel.load(path)
    return intent.score_requests(model, read_table(spark, base, "score_requests"))


def retrain_intent_model(spark: SparkSession, base: str, learned: str = "2018-01-01", renewed: str = "2018-07-01") -> DataFrame:
    """Store a model of the sessions before ``learned``; replace it if one of those before ``renewed`` is better."""
    prepare_session(spark)
    return retraining.retrain(
        sessions.read_sessions(spark, base), read_table(spark, base, "score_requests"), _store(spark, "retrain_intent_model"), learned, renewed)


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far the prediction requests have moved from the sessions, per model input."""
    shared_root(spark)
    asked = intent.request_sessions(read_table(spark, base, "score_requests")).where("valid")
    return drift.feature_drift(_sessions(spark, base), asked)
