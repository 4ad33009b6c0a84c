"""Every table-reading job against its reference SQL, on sf0.01 and on the odd tables."""

import pytest
from helpers import assert_same_bag, duck

from tablewise.plans import  measurements, transfers

GENERATED = {
    "transfer_feature_pearson": (transfers.transfer_feature_pearson, transfers.TRANSFER_FEATURE_PEARSON_SQL),
    "transfer_feature_spearman": (transfers.transfer_feature_spearman, transfers.TRANSFER_FEATURE_SPEARMAN_SQL),
    "pearson_matrix": (measurements.pearson_of_positions, measurements.PEARSON_MATRIX_SQL),
    "spearman_matrix": (measurements.spearman_of_positions, measurements.SPEARMAN_MATRIX_SQL),
}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(GENERATED))
def test_correlation_matches_reference(spark, request, which, name):
    tables = request.getfixturevalue(which)
    job, sql = GENERATED[name]
    assert_same_bag(job(spark, tables), duck(tables), sql, rel=1e-9, abs_=1e-9)
