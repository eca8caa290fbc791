import pytest

from ledgerlens.plans import fraud as fr
from tests.compare import assert_same, duck

CASES = [
    (fr.fraud_windows_job, fr.FRAUD_WINDOWS_SQL, False),
    (fr.fraud_windows_hourly_job, fr.FRAUD_WINDOWS_HOURLY_SQL, False),
    (fr.window_merchant_counts_job, fr.WINDOW_MERCHANT_COUNTS_SQL, False),
    (fr.window_card_volume_job, fr.WINDOW_CARD_VOLUME_SQL, False),
    (fr.fraud_window_consistency_job, fr.FRAUD_WINDOW_CONSISTENCY_SQL, False),
    (fr.fraud_windows_recheck_job, fr.FRAUD_WINDOWS_RECHECK_SQL, False),
    (fr.daily_risk_summary_job, fr.DAILY_RISK_SUMMARY_SQL, False),
    (fr.fraud_window_gaps_job, fr.FRAUD_WINDOW_GAPS_SQL, False),
    (fr.window_range_counts_job, fr.WINDOW_RANGE_COUNTS_SQL, False),
    (fr.high_risk_window_transactions_job, fr.HIGH_RISK_WINDOW_TRANSACTIONS_SQL, False),
    (fr.three_way_report_job, fr.THREE_WAY_REPORT_SQL, False),
    (fr.three_way_report_corrected_job, fr.THREE_WAY_REPORT_CORRECTED_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql, ordered=ordered)
