"""Mapping from each exact query to the DuckDB reference SQL whose results it must match."""

from helpgauge.plans import (
    articles,
    articles_sql,
    classifying,
    classifying_sql,
    enriching,
    enriching_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    journeys,
    journeys_sql,
    loading,
    loading_sql,
    retention,
    retention_sql,
    trends,
    trends_sql,
    tuning,
    tuning_sql,
    users,
    users_sql,
)

REFERENCE_SQL_BY_QUERY = {
    loading.ingest_event_files: loading_sql.LOADED_EVENTS,
    loading.quarantine_bad_lines: loading_sql.QUARANTINED_LINES,
    loading.ingest_new_files_once: loading_sql.DELIVERY_LEDGER,
    loading.event_validation_report: loading_sql.VALIDATION_COUNTS,
    loading.fast_clock_actions: loading_sql.FUTURE_DATED_ACTIONS,
    loading.typed_action_table: loading_sql.TYPED_ACTIONS,
    history.classify_history: history_sql.LAST_READ_VERDICTS,
    history.classify_history_expire: history_sql.EXPIRING_VERDICTS,
    history.deflection_totals: history_sql.WINDOW_TOTALS,
    history.outcome_restatement_merge: history_sql.VERDICT_CHANGES,
    history.outcome_table_audit: history_sql.INVALID_OUTCOMES,
    history.site_events_totals: history_sql.SITE_TOTALS,
    classifying.classify_event_stream: classifying_sql.TIMER_OUTCOMES,
    classifying.pending_reads: classifying_sql.PENDING_READS,
    classifying.resume_from_saved_state: classifying_sql.OUTCOMES_WITH_CARRIED_READS,
    classifying.classify_stream_deadline: classifying_sql.DEADLINE_OUTCOMES,
    classifying.classify_stream_clock_guard: classifying_sql.CLOCK_GUARDED_OUTCOMES,
    classifying.resume_after_silence: classifying_sql.RESULTS_WITH_IDLE_PERIODS,
    classifying.idle_source_timeouts: classifying_sql.RESULTS_WITH_SINGLE_IDLE_PERIOD,
    classifying.backfill_stream_handover: classifying_sql.OUTCOMES_BY_PHASE,
    classifying.deflection_job: classifying_sql.TIMER_TOTALS,
    classifying.deflection_job_deadline: classifying_sql.DEADLINE_TOTALS,
    classifying.files_to_totals: classifying_sql.UPDATES_FROM_FILES,
    feeds.outcome_append_feed: feeds_sql.DELIVERED_OUTCOMES,
    feeds.totals_update_feed: feeds_sql.TOTALS_UPDATES,
    feeds.totals_table_upsert: feeds_sql.CURRENT_TOTALS,
    feeds.stream_closed_window_totals: feeds_sql.CLOSED_TOTALS,
    feeds.stream_failure_alerts: feeds_sql.FAILURE_ALERTS,
    feeds.stream_worst_faqs: feeds_sql.TOP_FAILING_ARTICLES_BY_RUN,
    enriching.stream_drop_repeats: enriching_sql.DISTINCT_ACTIONS,
    enriching.stream_help_visits: enriching_sql.STREAMED_VISITS,
    enriching.stream_ticket_context: enriching_sql.ISSUES_WITH_CONTEXT,
    retention.erase_inactive_users: retention_sql.ERASURE_REPORT,
    retention.event_table_archive: retention_sql.ARCHIVED_EVENTS,
    tuning.watermark_by_run: tuning_sql.RUN_PROGRESS,
    tuning.late_events: tuning_sql.LATE_ACTIONS,
    tuning.watermark_delay_sweep: tuning_sql.DROPS_BY_WATERMARK_DELAY,
    tuning.clock_lead_sweep: tuning_sql.DROPS_BY_CLOCK_SKEW,
    tuning.source_silences: tuning_sql.IDLE_PERIODS,
    tuning.premature_timeouts: tuning_sql.PREMATURE_TIMEOUTS,
    tuning.stream_batch_reconciliation: tuning_sql.STREAM_BATCH_COMPARISON,
    tuning.classifier_state_by_run: tuning_sql.STATE_BY_RUN,
    tuning.threshold_sweep: tuning_sql.RATES_BY_THRESHOLD,
    tuning.time_to_issue_curve: tuning_sql.SURVIVAL_CURVE,
    users.user_timeline: users_sql.NUMBERED_ACTIONS,
    users.issue_origins: users_sql.ISSUE_ORIGINS,
    users.user_state_upsert: users_sql.MERGED_USER_STATE,
    users.user_deflection_profile: users_sql.USER_PROFILES,
    users.approx_heavy_users: users_sql.HEAVY_USERS,
    users.shared_account_bias: users_sql.RATES_WITHOUT_HEAVY_USERS,
    articles.faq_scorecard: articles_sql.SCORECARD,
    articles.returns_after_success: articles_sql.LASTING_SUCCESSES,
    articles.faqs_read_together: articles_sql.SIMILAR_ARTICLES,
    trends.worst_faqs_by_day: trends_sql.DAILY_TOP_FAILING_ARTICLES,
    trends.deflection_rollup: trends_sql.ROLLUP,
    trends.rolling_deflection_rate: trends_sql.TRAILING_WEEK,
    trends.faq_weekly_change: trends_sql.WEEK_ON_WEEK,
    trends.failure_spikes: trends_sql.FAILURE_SPIKES,
    journeys.help_visits: journeys_sql.VISITS,
    journeys.reading_depth_funnel: journeys_sql.DEPTH_FUNNEL,
    journeys.failure_attribution: journeys_sql.FAILURE_ATTRIBUTION,
    journeys.top_failing_paths: journeys_sql.FAILING_PATHS,
    journeys.faq_transitions: journeys_sql.TRANSITIONS,
    journeys.faq_topic_groups: journeys_sql.TOPIC_GROUPS,
}
