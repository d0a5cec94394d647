"""Feature jobs against their reference SQL at sf0.01, and the laws of the slot tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsmill.plans import features as P
from newsmill.plans import prepare
from tests.oracle import assert_same

CASES = [
    (P.subject_index, P.SUBJECT_INDEX_SQL),
    (P.subject_onehot, P.SUBJECT_ONEHOT_SQL),
    (P.count_vector_full, P.COUNT_VECTOR_FULL_SQL),
    (P.vocab_pruned, P.VOCAB_PRUNED_SQL),
    (P.count_vector_pruned, P.COUNT_VECTOR_PRUNED_SQL),
    (P.date_parts_vector, P.DATE_PARTS_VECTOR_SQL),
    (P.date_histogram, P.DATE_HISTOGRAM_SQL),
    (P.spearman_matrix, P.SPEARMAN_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


def test_feature_table_laws(spark, sf01):
    rows = P.article_feature_table(spark, sf01)
    toks = prepare.tokenize_articles(spark, sf01)
    text_sum = rows.where("block = 'text'").groupBy("id", "copy").agg(F.sum("value").alias("s"))
    lengths = toks.select("id", "copy", F.size("text_tokens").alias("k"))
    bad = lengths.join(text_sum, ["id", "copy"], "left").where(F.coalesce("s", F.lit(0.0)) != F.col("k"))
    assert bad.count() == 0
    subj = rows.where("block = 'subject'").groupBy("id", "copy").count()
    assert subj.count() == toks.count() and subj.where("count != 1").count() == 0


def test_slot_names_are_dense(spark, sf01):
    names = P.feature_slot_names(spark, sf01)
    for fs in ("full", "pruned", "title_subject_date"):
        slots = sorted(r[0] for r in names.where(F.col("feature_set") == fs).select("slot").collect())
        assert slots == list(range(len(slots)))
    pruned_text = names.where("feature_set = 'pruned' AND block = 'text'").count()
    assert pruned_text == P.vocab_pruned(spark, sf01).count()
