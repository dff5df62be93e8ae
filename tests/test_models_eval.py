import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.ml import evaluation as ev
from tests.oracle import assert_same, duck_for


@pytest.mark.parametrize("fn,sql", [(ev.multiclass_metrics, ev.MULTICLASS_METRICS_SQL),
                                    (ev.regression_metrics, ev.REGRESSION_METRICS_SQL),
                                    (ev.kernel_density, ev.KERNEL_DENSITY_SQL)])
def test_metrics_match_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_for(sf001), sql, rel=1e-7)


def test_correlation(spark, sf001):
    r = ev.correlation(spark, sf001).collect()[0]
    assert math.isclose(r["pearson"], duck_for(sf001).sql(ev.CORRELATION_PEARSON_SQL).fetchall()[0][0], rel_tol=1e-6)
    assert -1 <= r["spearman"] <= 1
