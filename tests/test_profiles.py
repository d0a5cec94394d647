"""Profiling and group-total jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from newsmill.plans import profiles as P
from tests.oracle import assert_same, duck_rows

CASES = [
    (P.table_profile, P.TABLE_PROFILE_SQL),
    (P.head_n, P.HEAD_N_SQL),
    (P.uniqueness_profile, P.UNIQUENESS_PROFILE_SQL),
    (P.subject_totals, P.SUBJECT_TOTALS_SQL),
    (P.label_totals, P.LABEL_TOTALS_SQL),
    (P.subject_label_totals, P.SUBJECT_LABEL_TOTALS_SQL),
    (P.subject_label_pivot, P.SUBJECT_LABEL_PIVOT_SQL),
    (P.null_profile, P.NULL_PROFILE_SQL),
    (P.describe_columns, P.DESCRIBE_COLUMNS_SQL),
    (P.distinct_subjects, P.DISTINCT_SUBJECTS_SQL),
    (P.subject_totals_recode, P.SUBJECT_TOTALS_RECODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


def test_approx_distinct_within_tolerance(spark, sf01, duck01):
    exact = {r[0]: r for r in duck_rows(duck01, P.APPROX_DISTINCT_EXACT_SQL)}
    got = P.approx_distinct_profile(spark, sf01).collect()
    assert len(got) == 2
    for row in got:
        want = exact[row["source"]]
        assert row["rows"] == want[1]
        for i, name in enumerate(["titles_est", "texts_est", "words_est"], start=2):
            assert abs(row[name] - want[i]) <= 0.15 * want[i], (name, row[name], want[i])
    again = P.approx_distinct_profile(spark, sf01).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
