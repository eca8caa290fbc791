import pytest

from ledgerlens.plans import audit
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(audit.payment_audit_job(spark, tables), duck(tables), audit.PAYMENT_AUDIT_SQL,
                ordered=True)
