"""Cleaning, fingerprint, audit, file-load and staged-rule jobs against DuckDB reference SQL."""

import os

import pytest

from compare import assert_same_rows
from emporion import jobs
from emporion.plans import audit_sql as A
from emporion.plans import cleaning_sql as C
from emporion.plans import sessions_sql as SS
from emporion.plans import staging_rules_sql as S

CASES = {
    "clean_timestamps": C.TIMESTAMPS_BY_PROFILE_SQL, "clean_int": C.INSTALLMENTS_AS_INT_SQL,
    "clean_float": C.PAYMENT_VALUE_AS_DOUBLE_SQL, "clean_keys": C.STORED_FEEDBACK_KEYS_SQL,
    "hash_content": C.FEEDBACK_CONTENT_HASH_SQL, "hash_key_salted": C.ORDER_LINE_KEY_HASHES_SQL,
    "conform_schema": C.CONFORM_PRODUCTS_SQL, "check_constraints": A.CONSTRAINT_VIOLATIONS_SQL,
    "skip_processed_files": A.PROCESSED_FILES_SQL, "load_counts": A.LOAD_COUNTS_SQL,
    "load_order_files": A.ORDER_FILES_FINAL_SQL, "load_order_item_files": A.ORDER_ITEM_FILES_FINAL_SQL,
    "load_payment_files": A.PAYMENT_FILES_FINAL_SQL, "load_product_files": A.PRODUCT_FILES_FINAL_SQL,
    "load_seller_files": A.SELLER_FILES_FINAL_SQL, "load_user_files": A.USER_FILES_FINAL_SQL,
    "load_feedback_files": A.FEEDBACK_FILES_FINAL_SQL,
    "promote_insert_ignore": S.PROMOTED_ORDER_LINES_SQL, "archive_duplicates": S.ARCHIVED_ORDER_LINES_SQL,
    "promote_not_exists": S.PROMOTED_ORDERS_SQL, "split_new_duplicate": S.SESSION_DISPOSITIONS_SQL,
    "dedup_in_batch": S.SESSION_REPEATS_IN_DELIVERY_SQL, "ml_label_encode": SS.SESSION_LABELS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.exists(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(getattr(jobs, name)(spark, base), base, CASES[name])
