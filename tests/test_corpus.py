"""Corpus jobs against their reference SQL, on the generated and the odd tables."""

import pytest

from presswork.plans import corpus, corpus_sql
from tests.helpers import assert_same_rows

CASES = [
    (corpus.scan_taxonomy_ranks, corpus_sql.SCAN_TAXONOMY_SQL),
    (corpus.curate_articles, corpus_sql.CURATED_CORPUS_SQL),
    (corpus.sort_articles, corpus_sql.SORTED_ARTICLES_SQL),
    (corpus.taxonomy_rank, corpus_sql.TAXONOMY_RANK_SQL),
    (corpus.dedup_by_url, corpus_sql.FIRST_ROW_PER_URL_SQL),
    (corpus.dedup_stats, corpus_sql.DEDUP_COUNTS_SQL),
    (corpus.drop_blank_urls, corpus_sql.NON_BLANK_URL_ROWS_SQL),
    (corpus.merge_categories, corpus_sql.MERGED_CATEGORIES_SQL),
    (corpus.shared_urls, corpus_sql.SHARED_URLS_SQL),
    (corpus.export_columns, corpus_sql.EXPORT_COLUMNS_SQL),
    (corpus.select_categories, corpus_sql.SELECTED_CATEGORIES_SQL),
    (corpus.word_count, corpus_sql.WORD_COUNTS_SQL),
    (corpus.publish_year, corpus_sql.PUBLISH_YEARS_SQL),
    (corpus.filter_min_year, corpus_sql.RECENT_ARTICLES_SQL),
    (corpus.filter_word_range, corpus_sql.MID_LENGTH_ARTICLES_SQL),
    (corpus.corpus_profile, corpus_sql.CORPUS_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
