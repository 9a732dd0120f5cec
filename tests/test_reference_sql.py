"""Frontier, crawl-log, section and training jobs against their reference SQL."""

import pytest

from presswork.plans import crawl, exports, frontier, frontier_sql, scoring, training, training_sql
from tests.helpers import assert_same_rows

CASES = [
    (frontier.frontier_url_set, frontier_sql.QUEUED_URLS_SQL),
    (frontier.known_urls, frontier_sql.KNOWN_URLS_SQL),
    (frontier.crawl_progress, frontier_sql.CRAWL_PROGRESS_SQL),
    (frontier.pending_urls, frontier_sql.PENDING_URLS_SQL),
    (frontier.drain_frontier, frontier_sql.DRAINED_QUEUE_SQL),
    (frontier.extend_frontier, frontier_sql.EXTENDED_QUEUE_SQL),
    (frontier.sort_frontier, frontier_sql.SORTED_QUEUE_SQL),
    (frontier.url_id, frontier_sql.QUEUE_URL_IDS_SQL),
    (frontier.queue_validation, frontier_sql.QUEUE_PROBLEMS_SQL),
    (frontier.queue_waiting_time, frontier_sql.QUEUE_WAITING_SQL),
    (frontier.latest_fetch_per_url, frontier_sql.LATEST_FETCH_SQL),
    (frontier.attach_pages, frontier_sql.PENDING_WITH_PAGES_SQL),
    (frontier.scan_valid_sections, frontier_sql.VALID_SECTION_ROWS_SQL),
    (crawl.failure_cutoff, frontier_sql.FAILURE_CUTOFF_SQL),
    (crawl.fetch_outcomes, frontier_sql.FETCH_OUTCOMES_SQL),
    (exports.section_quality, frontier_sql.SECTION_QUALITY_SQL),
    (exports.valid_sections, frontier_sql.VALID_SECTIONS_SQL),
    (exports.section_quota, frontier_sql.SECTION_QUOTA_SQL),
    (exports.select_training_articles, frontier_sql.TRAINING_ARTICLES_SQL),
    (training.article_url_set, training_sql.ARTICLE_LINE_URLS_SQL),
    (training.scan_jsonl_lenient, training_sql.LENIENT_ARTICLE_LINES_SQL),
    (training.scan_category_shards, training_sql.SHARD_LINES_SQL),
    (training.split_counts, training_sql.SPLIT_COUNTS_SQL),
    (training.row_at, training_sql.CHECK_ROW_SQL),
    (training.quarantine_bad_lines, training_sql.BAD_LINES_SQL),
    (training.training_pairs, training_sql.USABLE_PAIRS_SQL),
    (training.articles_to_pairs, training_sql.ARTICLE_PAIRS_SQL),
    (scoring.unmask_labels, training_sql.UNMASKED_LABELS_SQL),
    (scoring.generation_length, training_sql.GENERATION_LENGTH_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


WRITE_CASES = [
    (exports.write_jsonl, "ALL_ARTICLES_SQL"),
    (exports.write_json_array, "ALL_ARTICLES_SQL"),
    (exports.export_xlsx, "EXPORT_COLUMNS_SQL"),
    (exports.append_jsonl, "ARTICLES_TWICE_SQL"),
    (exports.append_json_array, "ARTICLES_TWICE_SQL"),
    (exports.finalize_corpus, "FINAL_CORPUS_SQL"),
    (exports.compact_categories, "COMPACTED_CORPUS_SQL"),
]


@pytest.mark.parametrize("job,name", WRITE_CASES, ids=[c[0].__name__ for c in WRITE_CASES])
def test_written_outputs_read_back(spark, sf01, job, name):
    from presswork.plans import corpus_sql
    assert_same_rows(job(spark, sf01), getattr(corpus_sql, name), sf01)
