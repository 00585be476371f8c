"""Compare each job with its reference SQL, where available, on the sample, edge-case and empty datasets."""

from functools import partial

import pytest

from orderloom import crosscheck
from orderloom.jobs import JOBS
from orderloom.operators.concurrent import run_concurrently
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name in JOBS if crosscheck.has_statement(name)]
)
def test_job_matches_reference_sql(spark, shop, odd_shop, empty_shop, name):
    def check_dataset(source_dir: str) -> None:
        try:
            assert_matches_sql(JOBS[name](spark, source_dir), name, source_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {source_dir}")
            raise

    run_concurrently(
        spark,
        *[
            partial(check_dataset, source_dir)
            for source_dir in (shop, odd_shop, empty_shop)
        ],
    )
