"""Every job that has an SQL statement of its result gives the same rows as
that statement run by DuckDB over the same Parquet files: on the smallest
data set and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck, sf_dir
from tapline.plans import comments, dataset, faults, faults_sql, lab, lab_sql, panel, panel_sql, prep, prep_sql, raters, raters_sql, streams

CASES = {
    "recode_votes": (panel.recode_votes, panel_sql.RECODE_VOTES_SQL),
    "clean_votes": (panel.clean_votes, panel_sql.CLEAN_VOTES_SQL),
    "weighted_validated_votes": (panel.weighted_validated_votes, panel_sql.WEIGHTED_VALIDATED_VOTES_SQL),
    "unknown_rater_votes": (panel.unknown_rater_votes, panel_sql.UNKNOWN_RATER_VOTES_SQL),
    "first_readings": (lab.first_readings, lab_sql.FIRST_READINGS_SQL),
    "clean_measurements": (lab.clean_measurements, lab_sql.CLEAN_MEASUREMENTS_SQL),
    "component_vocabulary": (lab.component_vocabulary, lab_sql.COMPONENT_VOCABULARY_SQL),
    "brand_vocabulary": (panel.brand_vocabulary, panel_sql.BRAND_VOCABULARY_SQL),
    "brand_indicators": (panel.brand_indicators, panel_sql.BRAND_INDICATORS_SQL),
    "batch_join_coverage": (dataset.batch_join_coverage, lab_sql.BATCH_JOIN_COVERAGE_SQL),
    "accuracy": (prep.accuracy, prep_sql.ACCURACY_SQL),
    "classification_report": (prep.classification_report, prep_sql.CLASSIFICATION_REPORT_SQL),
    "column_moments": (prep.column_moments, prep_sql.COLUMN_MOMENTS_SQL),
    "standardize_features": (prep.standardize_features, prep_sql.STANDARDIZE_FEATURES_SQL),
    "fill_sentinel": (prep.fill_sentinel, prep_sql.FILL_SENTINEL_SQL),
    "scale_and_fill": (prep.scale_and_fill, prep_sql.SCALE_AND_FILL_SQL),
    "scale_holdout_on_training": (prep.scale_holdout_on_training, prep_sql.SCALE_HOLDOUT_ON_TRAINING_SQL),
    "comment_idf": (comments.comment_idf, prep_sql.COMMENT_IDF_SQL),
    "tfidf_comments": (comments.tfidf_comments, prep_sql.TFIDF_COMMENTS_SQL),
    "train_test_split": (prep.train_test_split, prep_sql.TRAIN_TEST_SPLIT_SQL),
    "oversample_minority": (prep.oversample_minority, prep_sql.OVERSAMPLE_MINORITY_SQL),
    "stratified_folds": (prep.stratified_folds, prep_sql.STRATIFIED_FOLDS_SQL),
    "merge_site_votes": (panel.merge_site_votes, panel_sql.MERGE_SITE_VOTES_SQL),
    "votes_csv_round_trip": (panel.votes_csv_round_trip, prep_sql.VOTES_CSV_ROUND_TRIP_SQL),
    "load_lab_results": (lab.load_lab_results, lab_sql.LOAD_LAB_RESULTS_SQL),
    "normalize_column_names": (lab.normalize_column_names, lab_sql.NORMALIZE_COLUMN_NAMES_SQL),
    "check_rater_lookups": (panel.check_rater_lookups, panel_sql.CHECK_RATER_LOOKUPS_SQL),
    "resolve_rater_names": (panel.resolve_rater_names, panel_sql.RESOLVE_RATER_NAMES_SQL),
    "normalize_brands": (panel.normalize_brands, panel_sql.NORMALIZE_BRANDS_SQL),
    "batch_keys": (lab.batch_keys, lab_sql.BATCH_KEYS_SQL),
    "test_batch_readings": (lab.test_batch_readings, lab_sql.TEST_BATCH_READINGS_SQL),
    "subset_votes": (panel.subset_votes, panel_sql.SUBSET_VOTES_SQL),
    "weighted_vote_label": (panel.weighted_vote_label, panel_sql.WEIGHTED_VOTE_LABEL_SQL),
    "vote_means": (panel.vote_means, panel_sql.VOTE_MEANS_SQL),
    "first_readings_verdict": (dataset.first_readings_verdict, lab_sql.FIRST_READINGS_VERDICT_SQL),
    "batch_dataset": (dataset.batch_dataset, lab_sql.BATCH_DATASET_SQL),
    "batch_dataset_multi_target": (dataset.batch_dataset_multi_target, lab_sql.BATCH_DATASET_MULTI_TARGET_SQL),
    "materialize_dataset": (dataset.materialize_dataset, lab_sql.BATCH_DATASET_SQL),
    "class_counts": (prep.class_counts, prep_sql.CLASS_COUNTS_SQL),
    "failure_by_reading_range": (faults.failure_by_reading_range, faults_sql.FAILURE_BY_READING_RANGE_SQL),
    "failure_terms": (faults.failure_terms, faults_sql.FAILURE_TERMS_SQL),
    "recover_rater_names": (raters.recover_rater_names, raters_sql.RECOVER_RATER_NAMES_SQL),
    "responses_until_verdict": (raters.responses_until_verdict, raters_sql.RESPONSES_UNTIL_VERDICT_SQL),
    "stream_batch_verdicts": (streams.stream_batch_verdicts, panel_sql.WEIGHTED_VOTE_LABEL_SQL),
    "stream_clean_measurements": (streams.stream_clean_measurements, lab_sql.CLEAN_MEASUREMENTS_SQL),
}

DATA_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    cons = {}
    yield lambda folder: cons.setdefault(folder, duck(folder))
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, connections, name, data_set):
    job, sql = CASES[name]
    folder = sf_dir(data_set)
    assert_same(job(spark, folder), connections(folder), sql)
