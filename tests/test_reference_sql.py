"""Each report with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from compare import diff, duck
from conftest import data_dir
from roadspeed.plans import areas, index, log, readings, snapshots
from roadspeed.streaming import corrections, jobs

CASES = [
    (mod, name) for mod in (readings, log, index, areas, snapshots, jobs, corrections)
    for name in dir(mod) if name.endswith("_SQL") and callable(getattr(mod, name[:-4].lower(), None))
]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir())


@pytest.mark.parametrize("mod,const", CASES, ids=[c for _, c in CASES])
def test_matches_reference(spark, con, mod, const):
    fn = getattr(mod, const[:-4].lower())
    got = fn(spark, data_dir()).toPandas()
    expected = con.execute(getattr(mod, const)).df()
    assert not diff(got, expected)


def test_every_reference_has_rows(con):
    for mod, const in CASES:
        assert len(con.execute(getattr(mod, const)).df()) > 0, const
