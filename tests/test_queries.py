"""Compare every query expressible in SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linework.plans import (
    counters,
    estimates,
    events,
    exports,
    lengths,
    merges,
    numbers,
    quality,
    raw_files,
    records,
    search,
    sorting,
    streams,
    upkeep,
    words,
)
from linework.plans.catalog import all_queries
from linework.session import session_settings
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, get_data_dir

REFERENCE_SQL = {
    words.word_count: words.DOCUMENT_WORD_COUNTS_SQL,
    words.tokenize: words.TOKENS_SQL,
    words.tokenize_job: words.TOKENS_SQL,
    words.word_count_job: words.COPIED_WORD_COUNTS_SQL,
    words.vocabulary_single_file: words.VOCABULARY_LINES_SQL,
    words.top_words_without_stop_words: words.TOP_WORDS_SQL,
    words.word_index: words.WORD_INDEX_SQL,
    words.word_pair_counts: words.WORD_PAIRS_SQL,
    words.vocabulary_change: words.VOCABULARY_CHANGE_SQL,
    words.word_rank: words.WORD_RANK_SQL,
    lengths.line_length: lengths.LINE_LENGTHS_SQL,
    lengths.token_length: lengths.TOKEN_LENGTHS_SQL,
    lengths.metric_rows: lengths.METRIC_ROWS_SQL,
    lengths.line_length_totals: lengths.LINE_TOTALS_SQL,
    lengths.line_totals_job: lengths.LINE_TOTALS_SQL,
    lengths.word_length_totals: lengths.WORD_TOTALS_SQL,
    lengths.line_mean_job: lengths.LINE_TOTALS_AND_MEAN_SQL,
    lengths.word_mean_job: lengths.WORD_TOTALS_AND_MEAN_SQL,
    lengths.mean_line_length: lengths.MEAN_LINE_LENGTH_SQL,
    lengths.mean_word_length: lengths.MEAN_WORD_LENGTH_SQL,
    lengths.word_length_spread: lengths.WORD_LENGTH_STATS_SQL,
    lengths.line_length_histogram: lengths.LINE_LENGTH_HISTOGRAM_SQL,
    lengths.line_length_quantiles: lengths.LINE_LENGTH_QUANTILES_SQL,
    lengths.longest_lines: lengths.LONGEST_LINES_SQL,
    lengths.file_line_stats: lengths.FILE_LINE_STATS_SQL,
    sorting.sort_lines: sorting.NUMBERED_LINES_SQL,
    sorting.sort_line_lengths: sorting.SORTED_LENGTHS_SQL,
    sorting.sort_line_lengths_job: sorting.NUMBERED_LENGTHS_SQL,
    sorting.uniq_line_counts: sorting.DISTINCT_LINE_COUNTS_SQL,
    sorting.side_line_copies: sorting.SIDE_LINE_COPIES_SQL,
    sorting.replicate_side_file: sorting.REPLICATED_LINES_SQL,
    sorting.replicate_side_file_job: sorting.NUMBERED_REPLICATED_LINES_SQL,
    numbers.parse_long: numbers.PARSED_NUMBERS_SQL,
    numbers.sort_numbers: numbers.SORTED_NUMBERS_SQL,
    numbers.sort_numbers_job: numbers.NUMBERED_NUMBERS_SQL,
    numbers.number_percentiles: numbers.NUMBER_PERCENTILES_SQL,
    numbers.number_runs: numbers.NUMBER_RUNS_SQL,
    numbers.check_sorted_files: numbers.DESCENTS_SQL,
    counters.kv_text_scan: counters.LENGTH_COUNTERS_SQL,
    counters.sum_by_key: counters.COUNTER_TOTALS_SQL,
    counters.stored_means: counters.STORED_MEANS_SQL,
    search.grep_match_counts: search.MATCH_COUNTS_SQL,
    search.grep_side_phrases: search.PHRASE_COUNTS_SQL,
    search.sed_edit_lines: search.CLEANED_LINES_SQL,
    exports.stop_word_counts: exports.STOP_WORD_COUNTS_SQL,
    exports.keyed_event_lines: exports.KEYED_EVENT_LINES_SQL,
    exports.event_id_list: exports.EVENT_ID_LINES_SQL,
    exports.counts_replacing_lengths: words.WORD_COUNTS_SQL,
    exports.copied_counter_totals: exports.COPIED_COUNTER_TOTALS_SQL,
    exports.old_layout_extract: records.OLD_LAYOUT_LINES_SQL,
    exports.length_counts_file: exports.LENGTH_COUNT_LINES_SQL,
    records.split_fields: records.SPLIT_FIELDS_SQL,
    records.filter_last_field: records.OLD_LAYOUT_LINES_SQL,
    records.append_suffix: records.EXTENDED_LINES_SQL,
    records.backfill_fields: records.BACKFILLED_LINES_SQL,
    records.backfill_fields_job: records.NUMBERED_BACKFILLED_LINES_SQL,
    records.lazy_output_by_feed: records.EXTRACT_SIZES_SQL,
    records.awk_select_fields: records.DATA_USAGE_FIELDS_SQL,
    records.record_layout_census: records.LAYOUT_COUNTS_SQL,
    records.load_records_table: records.TYPED_RECORDS_SQL,
    records.area_totals_lookup: records.AREA_TOTALS_SQL,
    records.account_running_totals: records.RUNNING_TOTALS_SQL,
    records.profile_record_fields: records.FIELD_PROFILE_SQL,
    events.extract_key: events.LINE_KEYS_SQL,
    events.one_per_key: events.EARLIEST_PER_KEY_SQL,
    events.dedup_events: events.LINE_PER_KEY_SQL,
    events.dedup_events_job: events.NUMBERED_LINE_PER_KEY_SQL,
    events.dedup_events_keep_unmatched: events.DELIVERY_OUTCOMES_SQL,
    events.load_events_table: events.TYPED_EVENTS_SQL,
    events.duplicate_report: events.DUPLICATE_COUNTS_SQL,
    events.conflicting_events: events.CONFLICTS_SQL,
    events.resend_delays: events.RESEND_DELAYS_SQL,
    events.daily_event_counts: events.DAILY_EVENT_COUNTS_SQL,
    events.event_sessions: events.SESSIONS_SQL,
    events.event_chain_roots: events.CHAIN_ROOTS_SQL,
    upkeep.compare_outputs: upkeep.OUTPUT_DIFFERENCES_SQL,
    upkeep.compact_logs_job: upkeep.ARCHIVED_LINES_SQL,
    upkeep.fold_multiline_records_job: upkeep.MULTILINE_RECORDS_SQL,
    quality.repeated_file_reads: quality.DUPLICATE_READS_SQL,
    quality.feed_silences: quality.DELIVERY_GAPS_SQL,
    quality.rejected_record_counts: quality.REJECT_COUNTS_SQL,
    quality.record_corrections: quality.CORRECTIONS_SQL,
    merges.word_count_merge: merges.MERGED_WORD_COUNTS_SQL,
    merges.dedup_events_merge: merges.MERGED_EVENTS_SQL,
    merges.upsert_records: merges.LATEST_RECORDS_SQL,
    merges.backfill_in_place: merges.BACKFILLED_TABLE_SQL,
    streams.stream_word_count: words.WORD_COUNTS_SQL,
    streams.stream_line_mean: streams.DAILY_LINE_MEANS_SQL,
    streams.stream_backfill_fields: records.BACKFILLED_LINES_SQL,
    streams.stream_hourly_events: streams.HOURLY_EVENTS_SQL,
    streams.stream_resend_alerts: streams.FREQUENT_DELIVERIES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data, empty_data):
    """Run the selected comparisons concurrently, since one at a time would leave most cores idle."""
    data_dirs = {"shared": get_data_dir("sf0.01"), "odd": odd_data, "empty": empty_data}

    def compare(query, tables):
        session = spark.newSession()
        data_dir = data_dirs[tables]
        with session_settings(session, LARGE_DATA_SETTINGS if tables == "odd" else {}):
            assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shared", "odd", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(comparisons, query, tables):
    comparisons[query, tables].result()


def test_only_separately_tested_queries_lack_reference_sql():
    separately_tested_modules = {estimates.__name__, raw_files.__name__}
    queries_without_sql = {
        query
        for query in all_queries().values()
        if query not in REFERENCE_SQL
        and query.__module__ not in separately_tested_modules
    }
    assert queries_without_sql == {
        events.discover_event_schema,
        events.unmatched_line_templates,
        streams.stream_dedup_events,
    }
