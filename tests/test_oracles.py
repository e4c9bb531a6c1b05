"""Every query with a DuckDB twin returns the same rows as the twin."""

import pytest

from podium.plans import jobs

from .oracle import SQL_DIR, diff, oracle_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job_for(name):
    found = getattr(jobs, f"{name}_job", None) or getattr(jobs, name, None)
    if found is None:
        from podium.streaming import live

        found = getattr(live, name)
    return found


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, sf_small, name):
    rows = job_for(name)(spark, sf_small).collect()
    extra, missing, n_spark, n_duck = diff(rows, oracle_rows(sf_small, name))
    assert not extra and not missing, f"{name}: spark {n_spark} rows, duckdb {n_duck}; only spark {extra}; only duckdb {missing}"


@pytest.mark.parametrize("name", [n for n in NAMES if not n.startswith("live_")])
def test_matches_duckdb_on_odd_rows(spark, data_dir, name):
    # A copy of the tables with extra nulls, repeated rows and repeated keys, when it is present.
    odd = data_dir / "odd"
    if not odd.is_dir():
        pytest.skip("no odd-rows tables beside the scale factors")
    rows = job_for(name)(spark, str(odd)).collect()
    extra, missing, n_spark, n_duck = diff(rows, oracle_rows(str(odd), name))
    assert not extra and not missing, f"{name}: spark {n_spark} rows, duckdb {n_duck}; only spark {extra}; only duckdb {missing}"
