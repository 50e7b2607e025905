"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from letargo.jobs import accounts, history, history_sql, notices, recipients, recipients_sql, reference_sql, reports, streams
from tests.oracle import assert_same

MODULES = (accounts, reports, notices, streams, history, recipients)
SQL = {**reference_sql.BY_QUERY, **history_sql.BY_QUERY, **recipients_sql.BY_QUERY}


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


NAMES = sorted(SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(job(name)(spark, folder), folder, SQL[name])
