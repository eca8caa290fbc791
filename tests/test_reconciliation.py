from decimal import Decimal

import pytest

from ledgerlens.plans import reconciliation as rc
from tests.compare import assert_same, duck

CASES = [
    (rc.settlements_without_transaction_job, rc.SETTLEMENTS_WITHOUT_TRANSACTION_SQL, False),
    (rc.transactions_without_settlement_job, rc.TRANSACTIONS_WITHOUT_SETTLEMENT_SQL, False),
    (rc.reconciliation_amount_breaks_job, rc.RECONCILIATION_AMOUNT_BREAKS_SQL, False),
    (rc.merchant_reconciliation_job, rc.MERCHANT_RECONCILIATION_SQL, False),
    (rc.settlement_lag_days_job, rc.SETTLEMENT_LAG_DAYS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql, ordered=ordered)


def test_reconciliation_by_hand(spark):
    """Repeated transaction ids count a settlement once per copy; null ids match nothing."""
    settlements = spark.createDataFrame(
        [("a", "SETTLED", Decimal("10.50")), ("a", "SETTLED", Decimal("1.00")), ("b", "HELD", None),
         ("c", "SETTLED", Decimal("7.25")), (None, "SETTLED", Decimal("2.00")), ("b", None, Decimal("3.00")),
         ("d", "", Decimal("-4.00"))],
        "transaction_id string, settlement_status string, net_amount decimal(18,2)")
    streamed = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), ("e",)], "transaction_id string")
    assert [tuple(row) for row in rc.reconciliation(settlements, streamed).collect()] == [
        ("MATCHED", None, 1, Decimal("3.00")), ("MATCHED", "HELD", 1, None),
        ("MATCHED", "SETTLED", 6, Decimal("34.50")), ("SETTLEMENT_ONLY", "", 1, Decimal("-4.00")),
        ("SETTLEMENT_ONLY", "SETTLED", 2, Decimal("9.25"))]
