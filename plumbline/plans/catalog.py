"""Every job by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumbline.plans import arrivals, exports, feeds, history, landed, repair, report, runs, table_profile, zone
from plumbline.streaming import arrivals as stream_arrivals
from plumbline.streaming import counts as stream_counts
from plumbline.streaming import exports as stream_exports
from plumbline.streaming import reports as stream_reports
from plumbline.streaming import runs as stream_runs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "column_classes": table_profile.column_classes,
    "table_shape": table_profile.table_shape,
    "null_counts": table_profile.null_counts,
    "numeric_mean": table_profile.numeric_mean,
    "numeric_stddev": table_profile.numeric_stddev,
    "numeric_min_max": table_profile.numeric_min_max,
    "numeric_median": table_profile.numeric_median,
    "numeric_skewness": table_profile.numeric_skewness,
    "numeric_kurtosis": table_profile.numeric_kurtosis,
    "numeric_stats": table_profile.numeric_stats,
    "text_distinct_count": table_profile.text_distinct_count,
    "text_length_range": table_profile.text_length_range,
    "text_mode": table_profile.text_mode,
    "text_stats": table_profile.text_stats,
    "value_counts": table_profile.value_counts,
    "iqr_fences": table_profile.iqr_fences,
    "iterated_iqr_trim": table_profile.iterated_iqr_trim,
    "outlier_summary": table_profile.outlier_summary,
    "outlier_rows": table_profile.outlier_rows,
    "duplicate_stats": table_profile.duplicate_stats,
    "missing_stats": table_profile.missing_stats,
    "table_summary": table_profile.table_summary,
    "sample_rows": table_profile.sample_rows,
    "approx_numeric_median": table_profile.approx_numeric_median,
    "approx_iqr_fences": table_profile.approx_iqr_fences,
    "approx_outlier_summary": table_profile.approx_outlier_summary,
    "numeric_stats_by_export": exports.numeric_stats_by_export,
    "text_stats_by_export": exports.text_stats_by_export,
    "null_counts_by_export": exports.null_counts_by_export,
    "duplicate_stats_by_export": exports.duplicate_stats_by_export,
    "outlier_summary_by_export": exports.outlier_summary_by_export,
    "value_counts_by_export": exports.value_counts_by_export,
    "table_summary_by_export": exports.table_summary_by_export,
    "export_load_check": exports.export_load_check,
    "export_key_conflicts": exports.export_key_conflicts,
    "export_audit_sample": exports.export_audit_sample,
    "joint_outliers": exports.joint_outliers,
    "export_profile_to_date": stream_exports.export_profile_to_date,
    "export_value_drift": stream_exports.export_value_drift,
    "load_exports_once": stream_exports.load_exports_once,
    "stream_arrival_events": stream_arrivals.stream_arrival_events,
    "stream_admission_quarantine": stream_arrivals.stream_admission_quarantine,
    "stream_null_counts": stream_counts.stream_null_counts,
    "stream_value_counts": stream_counts.stream_value_counts,
    "stream_run_states": stream_runs.stream_run_states,
    "stream_report_ingest": stream_reports.stream_report_ingest,
    "profile_report": report.profile_report_of_listing,
    "report_json_sink": report.report_json_sink,
    "profile_customer_table": report.profile_customer_table,
    "approx_text_distinct_count": table_profile.approx_text_distinct_count,
    "approx_value_counts": table_profile.approx_value_counts,
    "arrival_events": arrivals.arrival_events,
    "file_admission": arrivals.file_admission,
    "admission_summary": arrivals.admission_summary,
    "admit_arrivals": arrivals.admit_arrivals,
    "event_redeliveries": arrivals.event_redeliveries,
    "arrival_lag": arrivals.arrival_lag,
    "unlisted_arrivals": arrivals.unlisted_arrivals,
    "report_write_echoes": arrivals.report_write_echoes,
    "missed_arrivals": arrivals.missed_arrivals,
    "object_state_from_events": arrivals.object_state_from_events,
    "run_latest_state": runs.run_latest_state,
    "run_outcomes_daily": runs.run_outcomes_daily,
    "runs_to_restart": runs.runs_to_restart,
    "resume_after_stop": runs.resume_after_stop,
    "job_info": runs.job_info,
    "feed_freshness": runs.feed_freshness,
    "ragged_line_report": landed.ragged_line_report,
    "header_variants": landed.header_variants,
    "profile_feeds": feeds.profile_feeds,
    "column_class_drift": feeds.column_class_drift,
    "landed_file_schemas": feeds.landed_file_schemas,
    "resent_records": feeds.resent_records,
    "repair_stored_reports": repair.repair_stored_reports,
    "load_report_history": history.load_report_history,
    "report_numeric_history": history.report_numeric_history,
    "report_outlier_history": history.report_outlier_history,
    "daily_quality_trend": history.daily_quality_trend,
    "report_catalog_upsert": history.report_catalog_upsert,
    "report_anomaly_model": history.report_anomaly_model,
    "report_column_drift": history.report_column_drift,
    "candidate_keys": zone.candidate_keys,
    "table_summary_all_tables": zone.table_summary_all_tables,
}
