"""Queries over the delivered feed tables agree with their expected-result SQL."""

import os

import pytest
import support

from stratum.plans import landing as L
from stratum.plans import prices as P
from stratum.plans import trips as T
from stratum.plans import vendors as V

CASES = [
    (T.trips_clean_query, T.TRIPS_CLEAN_SQL),
    (T.trips_daily_kpis_query, T.TRIPS_DAILY_KPIS_SQL),
    (T.trips_monthly_kpis_query, T.TRIPS_MONTHLY_KPIS_SQL),
    (T.trips_quality_report_query, T.TRIPS_QUALITY_REPORT_SQL),
    (V.vendor_history_query, V.VENDOR_HISTORY_SQL),
    (V.vendor_current_query, V.VENDOR_CURRENT_SQL),
    (V.scd1_latest_query, V.SCD1_LATEST_SQL),
    (V.cdc_ignore_nulls_query, V.CDC_IGNORE_NULLS_SQL),
    (V.scd2_untracked_query, V.SCD2_UNTRACKED_SQL),
    (V.vendor_history_by_arrival_query, V.VENDOR_HISTORY_BY_ARRIVAL_SQL),
    (V.owner_monthly_revenue_query, V.OWNER_MONTHLY_REVENUE_SQL),
    (V.owner_statements_query, V.OWNER_STATEMENTS_SQL),
    (V.vendors_then_and_now_query, V.VENDORS_THEN_AND_NOW_SQL),
    (P.rate_history_query, P.RATE_HISTORY_SQL),
    (P.prices_clean_query, P.PRICES_CLEAN_SQL),
    (P.prices_daily_avg_query, P.PRICES_DAILY_AVG_SQL),
    (P.prices_daily_avg_half_open_query, P.PRICES_DAILY_AVG_HALF_OPEN_SQL),
    (P.prices_daily_avg_by_stock_query, P.PRICES_DAILY_AVG_BY_STOCK_SQL),
    (P.prices_quality_report_query, P.PRICES_QUALITY_REPORT_SQL),
    (P.prices_drop_invalid_query, P.PRICES_DROP_INVALID_SQL),
    (P.prices_policy_query, P.PRICES_POLICY_SQL),
    (L.filename_timestamp_query, L.FILENAME_TIMESTAMP_SQL),
    (L.infer_strings_query, L.INFER_STRINGS_SQL),
    (L.infer_types_query, L.INFER_TYPES_SQL),
    (L.drift_fail_query, L.DRIFT_FAIL_SQL),
    (L.drift_ignore_query, P.TICKS_SQL),
]


def _dirs(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for cand in (os.path.join(root, "odd"), odd):
        if os.path.exists(os.path.join(cand, "vendor_changes.parquet")):
            out.append(cand)
            break
    return out


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, query, sql):
    for tables in _dirs(data_root):
        ok, msg = support.compare(query(spark, tables), sql, tables)
        assert ok, f"{tables}: {msg}"
