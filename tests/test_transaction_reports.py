import pytest

from ledgerlens.plans import transactions as tr
from tests.compare import assert_same, duck

CASES = [
    (tr.merchant_fraud_rates_job, tr.MERCHANT_FRAUD_RATES_SQL, False),
    (tr.card_network_volume_job, tr.CARD_NETWORK_VOLUME_SQL, False),
    (tr.currency_totals_job, tr.CURRENCY_TOTALS_SQL, False),
    (tr.transaction_type_totals_job, tr.TRANSACTION_TYPE_TOTALS_SQL, False),
    (tr.enrich_merchants_job, tr.ENRICH_MERCHANTS_SQL, False),
    (tr.category_volume_job, tr.CATEGORY_VOLUME_SQL, False),
    (tr.user_transaction_totals_job, tr.USER_TRANSACTION_TOTALS_SQL, False),
    (tr.top_users_by_volume_job, tr.TOP_USERS_BY_VOLUME_SQL, True),
    (tr.merchant_category_conflicts_job, tr.MERCHANT_CATEGORY_CONFLICTS_SQL, False),
    (tr.unknown_merchants_job, tr.UNKNOWN_MERCHANTS_SQL, False),
    (tr.daily_transaction_totals_job, tr.DAILY_TRANSACTION_TOTALS_SQL, False),
    (tr.flag_rule_agreement_job, tr.FLAG_RULE_AGREEMENT_SQL, False),
    (tr.flag_transactions_job, tr.FLAG_TRANSACTIONS_SQL, False),
    (tr.deduplicate_transactions_job, tr.DEDUPLICATE_TRANSACTIONS_SQL, False),
    (tr.duplicate_transaction_ids_job, tr.DUPLICATE_TRANSACTION_IDS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql, ordered=ordered)
