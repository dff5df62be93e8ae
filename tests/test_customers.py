import pytest

from tessera.plans import customers as c
from tests.oracle import assert_same, duck_for


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(c.customer_retention, c.CUSTOMER_RETENTION_SQL), (c.customer_value_scores, c.CUSTOMER_VALUE_SCORES_SQL),
                                      (c.event_funnel, c.EVENT_FUNNEL_SQL), (c.monthly_sales_outliers, c.MONTHLY_SALES_OUTLIERS_SQL),
                                      (c.nation_partners, c.NATION_PARTNERS_SQL)])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)
