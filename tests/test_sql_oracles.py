"""Queries that have a plain SQL definition, checked against DuckDB.

Each case runs the Spark job on a table folder and the SQL definition on the
same parquet files in DuckDB, then compares the rows as multisets (doubles to
6 places). The ``odd`` folder carries nulls, repeated rows and repeated keys.
"""

import pytest

from lifeboat.operators import features, impute, metrics, profile, split, votes
from lifeboat.plans import checks, feature_jobs, run_metrics
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    (feature_jobs.encode_category_nullable, feature_jobs.ENCODE_CATEGORY_NULLABLE_SQL),
    (feature_jobs.encode_binary, feature_jobs.ENCODE_BINARY_SQL),
    (feature_jobs.encode_category_default, feature_jobs.ENCODE_CATEGORY_DEFAULT_SQL),
    (feature_jobs.fill_constant, feature_jobs.FILL_CONSTANT_SQL),
    (feature_jobs.family_size, feature_jobs.FAMILY_SIZE_SQL),
    (feature_jobs.is_alone, feature_jobs.IS_ALONE_SQL),
    (feature_jobs.token_count, feature_jobs.TOKEN_COUNT_SQL),
    (feature_jobs.title_extract, profile.TITLE_EXTRACT_SQL),
    (feature_jobs.title_normalize, profile.TITLE_NORMALIZE_SQL),
    (feature_jobs.title_encode, profile.TITLE_ENCODE_SQL),
    (feature_jobs.project_cast_rename, features.PROJECT_CAST_RENAME_SQL),
    (feature_jobs.label_projection, features.LABEL_PROJECTION_SQL),
    (feature_jobs.feature_table, features.FEATURE_TABLE_SQL),
    (feature_jobs.join_features_labels, features.JOIN_FEATURES_LABELS_SQL),
    (feature_jobs.vector_logistic, features.VECTOR_LOGISTIC_SQL),
    (feature_jobs.vector_gbt, features.VECTOR_GBT_SQL),
    (feature_jobs.vector_mlp, features.VECTOR_MLP_SQL),
    (feature_jobs.column_means, impute.COLUMN_MEANS_SQL),
    (feature_jobs.impute_mean, impute.IMPUTE_MEAN_SQL),
    (feature_jobs.impute_sentinel_mean, impute.IMPUTE_SENTINEL_MEAN_SQL),
    (feature_jobs.impute_with_frozen_means, impute.IMPUTE_WITH_FROZEN_MEANS_SQL),
    (feature_jobs.train_test_split, split.TRAIN_TEST_SPLIT_SQL),
    (run_metrics.scored_pairs, metrics.SCORED_PAIRS_SQL),
    (run_metrics.correct_predictions, metrics.CORRECT_PREDICTIONS_SQL),
    (run_metrics.prediction_counts, metrics.PREDICTION_COUNTS_SQL),
    (run_metrics.accuracy, metrics.ACCURACY_SQL),
    (run_metrics.precision, metrics.PRECISION_SQL),
    (run_metrics.recall, metrics.RECALL_SQL),
    (run_metrics.f1_score, metrics.F1_SCORE_SQL),
    (run_metrics.confusion_matrix_by_run, metrics.CONFUSION_MATRIX_BY_RUN_SQL),
    (run_metrics.evaluation_report, metrics.EVALUATION_REPORT_SQL),
    (run_metrics.weighted_f1, metrics.WEIGHTED_F1_SQL),
    (run_metrics.metrics_by_threshold, metrics.METRICS_BY_THRESHOLD_SQL),
    (run_metrics.threshold_curve_binned, metrics.THRESHOLD_CURVE_BINNED_SQL),
    (run_metrics.threshold_classify, run_metrics.THRESHOLD_CLASSIFY_SQL),
    (run_metrics.prediction_projection, run_metrics.PREDICTION_PROJECTION_SQL),
    (run_metrics.vector_stack, votes.VECTOR_STACK_SQL),
    (run_metrics.vote_patterns, votes.VOTE_PATTERNS_SQL),
    (checks.feature_profile, profile.FEATURE_PROFILE_SQL),
    (checks.label_balance, profile.LABEL_BALANCE_SQL),
    (checks.sex_rule_accuracy, profile.SEX_RULE_ACCURACY_SQL),
    (checks.title_audit, profile.TITLE_AUDIT_SQL),
    (checks.label_rate_by_feature, profile.LABEL_RATE_BY_FEATURE_SQL),
    (checks.sex_rule_submission, profile.SEX_RULE_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    root = tables_dir(folder)
    assert_same_rows(job(spark, root), sql, root)


from lifeboat.plans import audits

AUDIT_CASES = [
    (audits.resent_files, audits.RESENT_FILES_SQL),
    (audits.run_summary, audits.RUN_SUMMARY_SQL),
    (audits.calibration_by_run, audits.CALIBRATION_BY_RUN_SQL),
    (audits.passenger_repeats, audits.PASSENGER_REPEATS_SQL),
    (audits.score_drift_by_run, audits.SCORE_DRIFT_BY_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", AUDIT_CASES, ids=[c[0].__name__ for c in AUDIT_CASES])
def test_audits_match_sql(spark, job, sql, folder):
    root = tables_dir(folder)
    assert_same_rows(job(spark, root), sql, root)
