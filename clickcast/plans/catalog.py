"""Registry of the jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

from clickcast.plans import (
    activity,
    cleaning,
    crosses,
    end_to_end,
    evaluation,
    experiments,
    exploring,
    importing,
    inputs,
    loading,
    months,
    profiles,
    sampling,
    screening,
    streams,
    training,
    variants,
)

JOBS = {
    job.__name__: job
    for job in (
        importing.import_raw_files,
        cleaning.clean_log_files,
        cleaning.clean_profile_files,
        cleaning.clean_label_files,
        cleaning.clean_both_logs,
        cleaning.audit_delivered_files,
        cleaning.check_input_integrity,
        activity.activity_features,
        activity.attach_user_total,
        activity.daily_counts,
        activity.hour_bucket_shares,
        activity.hourly_count_stats,
        activity.category_count_stats,
        activity.module_counts_and_shares,
        activity.top_categories,
        activity.longest_streak,
        activity.activity_tiers,
        activity.overdue_days,
        activity.bucketize_recency,
        activity.last_click_per_user,
        activity.active_users_only,
        activity.extended_activity_features,
        activity.activity_backfill,
        activity.session_features,
        activity.module_purchase_rates,
        profiles.encode_profiles,
        profiles.rank_profiles,
        profiles.approx_rank_profiles,
        profiles.merge_rank_and_raw,
        profiles.fill_mean,
        inputs.build_model_input,
        inputs.merge_all_features,
        inputs.training_matrix,
        crosses.feature_crosses,
        crosses.select_top_crosses,
        crosses.base_plus_top_features,
        crosses.cross_correlation_screen,
        exploring.describe_profiles,
        exploring.describe_log_columns,
        exploring.value_counts,
        exploring.approx_profile_quartiles,
        exploring.approx_distinct_values,
        exploring.approx_frequent_values,
        exploring.vocabulary_mismatch,
        exploring.compare_populations,
        exploring.feature_drift,
        exploring.robot_accounts,
        screening.correlation_top_k,
        screening.single_feature_auc,
        screening.counts_versus_shares,
        screening.purchase_rate_by_segment,
        sampling.downsample_negatives,
        sampling.holdout_split,
        sampling.kfold_assign,
        evaluation.evaluate_scores,
        evaluation.approx_auc,
        evaluation.auc_by_fold,
        evaluation.auc_by_activity,
        evaluation.lift_by_score_band,
        evaluation.early_stopping,
        evaluation.blend_scores,
        evaluation.blend_by_rank,
        evaluation.blend_weight_search,
        evaluation.greedy_blend,
        evaluation.calibrate_scores,
        loading.upsert_profiles,
        loading.upsert_labels,
        loading.load_log_with_restart,
        loading.refresh_features_with_late_clicks,
        loading.refresh_training_tables,
        streams.stream_clean_log,
        streams.stream_daily_counts,
        streams.stream_activity_features,
        streams.stream_profile_upserts,
        streams.stream_score_users,
        experiments.train_on_downsampled,
        experiments.train_active_only,
        experiments.train_subsampled_trees,
        experiments.compare_feature_sets,
        experiments.compare_activity_encodings,
        experiments.learn_cross_selection,
        experiments.prune_features_and_retrain,
        experiments.train_and_blend,
        training.score_with_saved_model,
        training.feature_importance,
        training.feature_gain,
        training.validation_curve,
        training.grid_search,
        training.train_holdout_refit,
        training.train_kfold_refit,
        months.score_from_saved_model,
        months.apply_model,
        months.retrain_with_new_month,
        variants.train_on_feature_file,
        variants.score_feature_file,
        variants.train_and_score_any_features,
        variants.downsample_train_and_score,
        variants.tune_train_and_score,
        variants.select_by_own_importance,
        end_to_end.purchase_scores_end_to_end,
    )
}
