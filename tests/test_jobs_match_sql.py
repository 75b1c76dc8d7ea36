"""Every job whose result SQL can state gives the same columns, types and rows as DuckDB."""

import pytest

from playtally.plans import (
    feed,
    feed_sql,
    history,
    history_sql,
    market,
    market_sql,
    modelling,
    modelling_sql,
    predictions,
    predictions_sql,
    replay,
    replay_sql,
    streams,
    streams_sql,
)
from playtally.session import run_concurrently
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    history.history_csv_load: history_sql.TYPED_EXPORT,
    history.history_csv_column_types: history_sql.EXPORT_COLUMN_PROFILE,
    history.history_clean: history_sql.COMPLETE_LISTINGS,
    history.history_rejects: history_sql.REJECTED_LISTINGS,
    history.history_repeated_listings: history_sql.DUPLICATE_LISTINGS,
    history.history_merge_feed: history_sql.MERGED_HISTORY,
    market.history_report: market_sql.KPI_CARDS,
    market.history_cards_text: market_sql.FORMATTED_KPI_CARDS,
    market.genre_choices: market_sql.GENRE_FILTER_OPTIONS,
    market.genre_selection: market_sql.TACTICS_LISTINGS,
    market.sales_by_year: market_sql.YEARLY_SALES,
    market.top_publishers: market_sql.TOP_PUBLISHERS,
    market.top_titles: market_sql.TOP_TITLES,
    market.detail_first_rows: market_sql.FIRST_ROWS,
    market.platform_leader_by_year: market_sql.TOP_PLATFORM_PER_YEAR,
    market.publisher_scorecards: market_sql.PUBLISHER_KPIS,
    market.history_summary_table: market_sql.SUMMARY_CUBE,
    predictions.live_report: predictions_sql.LIVE_REPORT,
    predictions.live_latest_card: predictions_sql.LATEST_CARD,
    predictions.live_series: predictions_sql.CHART_SERIES,
    predictions.prediction_residuals: predictions_sql.RESIDUALS,
    predictions.accuracy_by_segment: predictions_sql.SEGMENT_ACCURACY,
    predictions.rolling_error: predictions_sql.TRAILING_ERROR,
    predictions.worst_predicted_games: predictions_sql.HIGHEST_ERROR_GAMES,
    predictions.prediction_calibration: predictions_sql.CALIBRATION,
    predictions.predictions_against_baseline: predictions_sql.RMSE_AGAINST_BASELINE,
    predictions.prediction_table_append: predictions_sql.FINITE_PREDICTIONS,
    predictions.prediction_table_repair: predictions_sql.DISTINCT_PREDICTIONS,
    predictions.prediction_table_audit: predictions_sql.DAILY_MISSING_PREDICTIONS,
    predictions.scoring_backlog_by_hour: predictions_sql.HOURLY_BACKLOG,
    feed.feed_file_validation: feed_sql.FILE_VALIDATION_RESULTS,
    feed.feed_arrival_quality: feed_sql.ARRIVAL_QUALITY,
    feed.approx_frequent_publishers: feed_sql.FREQUENT_PUBLISHERS,
    replay.replay_sample: replay_sql.SAMPLES,
    replay.replay_chunks: replay_sql.CHUNKS,
    replay.replay_shuffled_chunks: replay_sql.SHUFFLED_CHUNKS,
    replay.replay_publish_csv: replay_sql.PUBLISHED_RECORDS,
    modelling.category_index: modelling_sql.CATEGORY_INDEX,
    modelling.training_features: modelling_sql.TRAINING_FEATURES,
    modelling.unseen_categories: modelling_sql.UNSEEN_LABELS,
    modelling.input_drift_by_day: modelling_sql.DAILY_DRIFT,
    streams.feed_csv_stream_read: streams_sql.DELIVERED_RECORDS,
    streams.stream_clean_append: streams_sql.CLEAN_RECORDS,
    streams.stream_features: streams_sql.RECORD_FEATURES,
    streams.stream_drop_resent: streams_sql.DISTINCT_RECORDS,
    streams.stream_history_changes: streams_sql.LISTING_CHANGES,
    streams.stream_hourly_sales: streams_sql.HOURLY_SALES,
    streams.stream_genre_cards: streams_sql.GENRE_KPIS,
    streams.stream_daily_top_publishers: streams_sql.DAILY_TOP_PUBLISHERS,
    streams.stream_activity_periods: streams_sql.ACTIVITY_PERIODS,
    streams.stream_accuracy_alerts: streams_sql.ACCURACY_ALERTS,
    streams.live_view_stream: streams_sql.FINAL_LIVE_VIEW,
    streams.stream_upsert_latest: streams_sql.LATEST_PER_GAME,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, sample_dir, awkward_dir, empty_dir, job):
    def compare_on(data_dir):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    run_concurrently(
        spark,
        lambda: compare_on(sample_dir),
        lambda: compare_on(awkward_dir),
        lambda: compare_on(empty_dir),
    )
