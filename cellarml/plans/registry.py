"""Every job by name, for the command line."""

from __future__ import annotations

from cellarml.plans import catalog, exports, lab, monitoring, refresh, streams, training

JOBS = {
    "ingest_sample_files": exports.ingest_sample_files,
    "forest_refresh_job": refresh.forest_refresh_job,
    "forest_backtest_job": refresh.forest_backtest_job,
    "forest_confidence_report": catalog.forest_confidence_report,
    "model_pair_significance": catalog.model_pair_significance,
    "score_incomplete_samples": catalog.score_incomplete_samples,
    "validation_leakage_job": exports.validation_leakage_job,
    "csv_scan": exports.csv_scan,
    "export_file_drift": exports.export_file_drift,
    "forest_leaf_probabilities": catalog.forest_leaf_probabilities,
    "csv_infer_schema": exports.csv_infer_schema,
    "file_header_check": exports.file_header_check,
    "quarantine_report": exports.quarantine_report,
    "export_sample_files": exports.export_sample_files,
    "linear_train": training.linear_train,
    "linear_train_normal": training.linear_train_normal,
    "naive_bayes_train": training.naive_bayes_train,
    "logistic_train": training.logistic_train,
    "forest_train": training.forest_train,
    "forest_describe": training.forest_describe,
    "retrain_and_compare": training.retrain_and_compare,
    "stream_ingest_sample_files": streams.stream_ingest_sample_files,
    "stream_score_samples": streams.stream_score_samples,
    "stream_window_metrics": streams.stream_window_metrics,
    "stream_confusion_counts": streams.stream_confusion_counts,
    "stream_score_requests": streams.stream_score_requests,
    "dedup_samples": lab.dedup_samples,
    "quarantine_invalid_samples": lab.quarantine_invalid_samples,
    "labeled_features": lab.labeled_features,
    "sample_validation_report": lab.sample_validation_report,
    "label_balance": lab.label_balance,
    "distinct_labels": lab.distinct_labels,
    "majority_baseline": lab.majority_baseline,
    "feature_summary": lab.feature_summary,
    "feature_correlation": lab.feature_correlation,
    "feature_bins": lab.feature_bins,
    "gram_sums": lab.gram_sums,
    "round_to_class": monitoring.round_to_class,
    "prediction_label_pairs": monitoring.prediction_label_pairs,
    "mean_squared_error": monitoring.mean_squared_error,
    "confusion_counts": monitoring.confusion_counts,
    "class_precision": monitoring.class_precision,
    "class_recall": monitoring.class_recall,
    "class_f1": monitoring.class_f1,
    "class_fpr": monitoring.class_fpr,
    "weighted_recall": monitoring.weighted_recall,
    "weighted_precision": monitoring.weighted_precision,
    "weighted_f1": monitoring.weighted_f1,
    "weighted_f05": monitoring.weighted_f05,
    "weighted_fpr": monitoring.weighted_fpr,
    "weighted_metrics": monitoring.weighted_metrics,
    "class_report": monitoring.class_report,
    "daily_model_metrics": monitoring.daily_model_metrics,
    "class_metrics_by_winery": monitoring.class_metrics_by_winery,
    "late_log_report": monitoring.late_log_report,
    "batch_score_samples": catalog.batch_score_samples,
    "linear_predict": catalog.linear_predict,
    "logistic_predict": catalog.logistic_predict,
    "naive_bayes_predict": catalog.naive_bayes_predict,
    "forest_predict": catalog.forest_predict,
    "forest_votes": catalog.forest_votes,
    "forest_soft_vote_predict": catalog.forest_soft_vote_predict,
    "saved_model_mse": catalog.saved_model_mse,
    "model_leaderboard": catalog.model_leaderboard,
    "forest_shape": catalog.forest_shape,
    "forest_feature_usage": catalog.forest_feature_usage,
    "model_feature_importance": catalog.model_feature_importance,
    "model_integrity_check": catalog.model_integrity_check,
}
