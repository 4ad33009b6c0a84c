"""Registry jobs whose output is not fixed by SQL: partition spread."""

import pytest

from tablewise.plans import premises


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_repartition_profile_spreads_rows_evenly(spark, request, which):
    tables = request.getfixturevalue(which)
    harmonised = premises.premises_harmonize(spark, tables)
    n = harmonised.count()
    sources = harmonised.rdd.getNumPartitions()
    prof = premises.premises_repartition_profile(spark, tables).collect()
    assert sorted(r["partition"] for r in prof) == [0, 1, 2, 3]
    assert sum(r["rows"] for r in prof) == n
    assert all(abs(r["rows"] - n / 4) <= sources for r in prof)
