import pytest

from ledgerlens.plans import settlements as st
from tests.compare import assert_same, duck

CASES = [
    (st.settlement_summary_job, st.SETTLEMENT_SUMMARY_SQL, True),
    (st.fee_analysis_job, st.FEE_ANALYSIS_SQL, True),
    (st.merchant_net_revenue_job, st.MERCHANT_NET_REVENUE_SQL, True),
    (st.settlement_control_totals_job, st.SETTLEMENT_CONTROL_TOTALS_SQL, False),
    (st.daily_settlement_totals_job, st.DAILY_SETTLEMENT_TOTALS_SQL, False),
    (st.merchant_reversal_rates_job, st.MERCHANT_REVERSAL_RATES_SQL, False),
    (st.settlement_quality_job, st.SETTLEMENT_QUALITY_SQL, False),
    (st.settlement_net_mismatches_job, st.SETTLEMENT_NET_MISMATCHES_SQL, False),
    (st.fee_rate_outliers_job, st.FEE_RATE_OUTLIERS_SQL, False),
    (st.duplicate_settlement_ids_job, st.DUPLICATE_SETTLEMENT_IDS_SQL, False),
    (st.price_settlements_job, st.PRICE_SETTLEMENTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql, ordered=ordered)
