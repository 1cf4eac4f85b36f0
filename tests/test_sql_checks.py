"""Each job against a plain SQL statement of its result, run by DuckDB over the same tables.

Both run on the smallest scale and on the odd copy of the tables (nulls, repeated rows and
repeated keys).  Rows are compared as multisets; doubles to a relative 1e-9.
"""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from emolens.plans import analysis, loads, recurring, reports, stored, streams

CASES = {
    "account_latest_post": (stored.account_latest_post, stored.LATEST_POST_PER_ACCOUNT_SQL),
    "recent_accounts": (stored.recent_accounts, stored.MOST_RECENT_ACCOUNTS_SQL),
    "top_posts_per_owner": (stored.top_posts_per_owner, stored.MOST_COMMENTED_POSTS_PER_OWNER_SQL),
    "target_posts": (stored.target_posts, stored.TARGET_POST_URLS_SQL),
    "account_activity_summary": (stored.account_activity_summary, stored.ACCOUNT_ACTIVITY_SQL),
    "comment_coverage": (stored.comment_coverage, stored.COMMENT_COVERAGE_SQL),
    "orphan_comments": (stored.orphan_comments, stored.ORPHAN_COMMENT_URLS_SQL),
    "duplicate_posts_audit": (stored.duplicate_posts_audit, stored.DUPLICATE_POSTS_SQL),
    "latest_post_snapshots": (stored.latest_post_snapshots, stored.CURRENT_POST_SNAPSHOT_SQL),
    "top_commenters": (stored.top_commenters, stored.MOST_ACTIVE_COMMENTERS_SQL),
    "repeated_comment_texts": (stored.repeated_comment_texts, stored.REPEATED_TEXTS_ACROSS_POSTS_SQL),
    "approx_comment_likes_percentiles": (stored.approx_comment_likes_percentiles, stored.COMMENT_LIKES_PERCENTILES_SQL),
    "similar_audiences": (stored.similar_audiences, stored.SIMILAR_AUDIENCES_SQL),
    "audience_retention": (stored.audience_retention, stored.AUDIENCE_RETENTION_SQL),
    "clean_store_build": (stored.clean_store_build, stored.CLEAN_COMMENTS_SQL),
    "emoji_context_terms": (analysis.emoji_context_terms, analysis.EMOJI_CONTEXT_TERMS_SQL),
    "comment_sentiment_stream": (streams.comment_sentiment_stream, streams.COMMENT_SENTIMENT_SQL),
    "comment_bursts": (streams.comment_bursts, streams.COMMENT_BURSTS_SQL),
    "comment_post_version": (loads.comment_post_version, loads.COMMENT_POST_VERSION_SQL),
    "refresh_and_report": (recurring.refresh_and_report, recurring.REFRESHED_EMOJI_REPORT_SQL),
    "emoji_totals_by_load": (recurring.emoji_totals_by_load, recurring.EMOJI_TOTALS_BY_LOAD_SQL),
    "text_corpus_build": (analysis.text_corpus_build, analysis.TEXT_CORPUS_SQL),
    "scorable_texts": (analysis.scorable_texts, analysis.SCORABLE_TEXTS_SQL),
    "sentiment_model_training": (analysis.sentiment_model_training, analysis.NAIVE_BAYES_MODEL_SQL),
    "sentiment_scores": (analysis.sentiment_scores, analysis.SENTIMENT_SCORES_SQL),
    "sentiment_analysis_table": (analysis.sentiment_analysis_table, analysis.SENTIMENT_ROWS_SQL),
    "emoji_sentiment": (analysis.emoji_sentiment, analysis.EMOJI_SENTIMENT_SQL),
    "hashtag_emoji_sentiment": (analysis.hashtag_emoji_sentiment, analysis.HASHTAG_SENTIMENT_SQL),
    "post_engagement_growth": (loads.post_engagement_growth, loads.ENGAGEMENT_GROWTH_SQL),
    "significant_emojis": (analysis.significant_emojis, analysis.SIGNIFICANT_EMOJIS_SQL),
    "significant_emoji_rows": (analysis.significant_emoji_rows, analysis.SIGNIFICANT_EMOJI_ROWS_SQL),
    "emoji_candidate_pairs": (analysis.emoji_candidate_pairs, analysis.EMOJI_PAIRS_SQL),
    "sentiment_model_holdout_accuracy": (analysis.sentiment_model_holdout_accuracy, analysis.HOLDOUT_ACCURACY_SQL),
    "emoji_sentiment_by_source": (analysis.emoji_sentiment_by_source, analysis.EMOJI_SENTIMENT_BY_SOURCE_SQL),
    "daily_sentiment": (analysis.daily_sentiment, analysis.DAILY_SENTIMENT_SQL),
    "top_emoji_usage_report": (analysis.top_emoji_usage_report, analysis.TOP_EMOJI_USAGE_SQL),
    "emoji_term_counts": (reports.emoji_term_counts, reports.EMOJI_TERM_COUNTS_SQL),
    "emoji_max_repeat": (reports.emoji_max_repeat, reports.EMOJI_MAX_REPEAT_SQL),
    "top_spammed_emojis": (reports.top_spammed_emojis, reports.TOP_SPAMMED_EMOJIS_SQL),
    "emoji_spam_source": (reports.emoji_spam_source, reports.EMOJI_SPAM_SOURCE_SQL),
    "emoji_support": (reports.emoji_support, reports.EMOJI_SUPPORT_SQL),
    "emoji_usage_by_source": (reports.emoji_usage_by_source, reports.EMOJI_USAGE_BY_SOURCE_SQL),
    "emoji_usage_daily": (reports.emoji_usage_daily, reports.EMOJI_USAGE_DAILY_SQL),
    "emoji_names_coverage": (reports.emoji_names_coverage, reports.UNNAMED_EMOJIS_SQL),
    "emoji_skin_tone_usage": (reports.emoji_skin_tone_usage, reports.SKIN_TONE_USAGE_SQL),
    "account_emoji_profile": (reports.account_emoji_profile, reports.ACCOUNT_EMOJI_PROFILE_SQL),
    "translated_texts": (reports.translated_texts, reports.TRANSLATED_TEXTS_SQL),
    "frequent_emoji_itemsets": (reports.frequent_emoji_itemsets, reports.FREQUENT_EMOJI_SETS_SQL),
    "basket_analysis_job": (reports.basket_analysis_job, reports.EMOJI_PAIR_RULES_SQL),
    "post_records_ingest": (loads.post_records_ingest, loads.POST_RECORDS_SQL),
    "comment_records_ingest": (loads.comment_records_ingest, loads.COMMENT_RECORDS_SQL),
    "pending_posts": (loads.pending_posts, loads.PENDING_POSTS_SQL),
    "stage_batches": (loads.stage_batches, loads.STAGE_REPORT_SQL),
    "refresh_all_batches": (loads.refresh_all_batches, loads.REFRESH_LOG_SQL),
    "late_post_loss": (loads.late_post_loss, loads.LATE_POST_LOSS_SQL),
    "post_refresh": (loads.post_refresh, loads.FIRST_BATCH_POST_REFRESH_SQL),
    "post_refresh_by_key": (loads.post_refresh_by_key, loads.FIRST_BATCH_POST_REFRESH_BY_KEY_SQL),
    "comment_refresh": (loads.comment_refresh, loads.FIRST_BATCH_COMMENT_REFRESH_SQL),
    "comment_refresh_dedupe": (loads.comment_refresh_dedupe, loads.FIRST_BATCH_COMMENT_REFRESH_DEDUPE_SQL),
    "landing_stream_ingest": (streams.landing_stream_ingest, loads.REFRESH_LOG_SQL),
    "comment_emoji_count_stream": (streams.comment_emoji_count_stream, streams.COMMENT_EMOJI_COUNTS_SQL),
    "hourly_emoji_trend_stream": (streams.hourly_emoji_trend_stream, streams.HOURLY_EMOJI_TREND_SQL),
    "post_first_seen_stream": (streams.post_first_seen_stream, streams.POST_FIRST_SEEN_SQL),
}


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", "inf" if math.isinf(v) else f"{v:.6e}")
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, str(v))

    return tuple(k(v) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12) or (
            math.isinf(a) and math.isinf(b) and (a > 0) == (b > 0)
        )
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir, sql):
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols
    got = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_sort_key)
    want = sorted((_norm(tuple(r)) for r in expected), key=_sort_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:3]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
