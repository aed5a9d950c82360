"""Each job that has an equivalent SQL statement, compared with DuckDB over the same tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from helpers import duckdb_rows, spark_rows
from pixelmill.plans import catalog, labelled, latents, prepare, publish, scenes, scores
from pixelmill.streaming import fingerprint_index

CASES = {
    "validate_shapes": (scenes.validate_shapes, scenes.VALIDATE_SHAPES_SQL),
    "scene_quarantine": (scenes.scene_quarantine, scenes.SCENE_QUARANTINE_SQL),
    "dataset_catalog": (catalog.dataset_catalog, catalog.DATASET_CATALOG_SQL),
    "quarantine_report": (catalog.quarantine_report, catalog.QUARANTINE_REPORT_SQL),
    "concept_arithmetic_report": (latents.concept_arithmetic_report,
                                  latents.CONCEPT_ARITHMETIC_REPORT_SQL),
    "normalize_pixels": (scenes.normalize_pixels, scenes.NORMALIZE_PIXELS_SQL),
    "to_grayscale": (scenes.to_grayscale, scenes.TO_GRAYSCALE_SQL),
    "threshold_at_mean": (scenes.threshold_at_mean, scenes.THRESHOLD_AT_MEAN_SQL),
    "subsample_for_hash": (scenes.subsample_for_hash, scenes.SUBSAMPLE_FOR_HASH_SQL),
    "average_hash": (scenes.average_hash, scenes.AVERAGE_HASH_SQL),
    "center_crop": (scenes.center_crop, scenes.CENTER_CROP_SQL),
    "dedup_images": (scenes.dedup_images, scenes.DEDUP_IMAGES_SQL),
    "duplicate_groups": (scenes.duplicate_groups, scenes.DUPLICATE_GROUPS_SQL),
    "cross_split_duplicates": (scenes.cross_split_duplicates, scenes.CROSS_SPLIT_DUPLICATES_SQL),
    "category_dedup_rates": (scenes.category_dedup_rates, scenes.CATEGORY_DEDUP_RATES_SQL),
    "assign_batches": (scenes.assign_batches, scenes.ASSIGN_BATCHES_SQL),
    "dedup_batch_summary": (scenes.dedup_batch_summary, scenes.DEDUP_BATCH_SUMMARY_SQL),
    "scan_dataset_split": (labelled.scan_dataset_split, labelled.SCAN_DATASET_SPLIT_SQL),
    "project_examples": (labelled.project_examples, labelled.PROJECT_EXAMPLES_SQL),
    "flatten_labels": (labelled.flatten_labels, labelled.FLATTEN_LABELS_SQL),
    "filter_by_class": (labelled.filter_by_class, labelled.FILTER_BY_CLASS_SQL),
    "gray_to_rgb": (labelled.gray_to_rgb, labelled.GRAY_TO_RGB_SQL),
    "class_counts": (labelled.class_counts, labelled.CLASS_COUNTS_SQL),
    "label_conflicts": (labelled.label_conflicts, labelled.LABEL_CONFLICTS_SQL),
    "dataset_profile": (labelled.dataset_profile, labelled.DATASET_PROFILE_SQL),
    "head_slice": (labelled.head_slice, labelled.HEAD_SLICE_SQL),
    "validation_split": (labelled.validation_split, labelled.VALIDATION_SPLIT_SQL),
    "validate_latents": (latents.validate_latents, latents.VALIDATE_LATENTS_SQL),
    "artifact_names": (latents.artifact_names, latents.ARTIFACT_NAMES_SQL),
    "denormalize_pixels": (latents.denormalize_pixels, latents.DENORMALIZE_PIXELS_SQL),
    "generated_to_pixels": (latents.generated_to_pixels, latents.GENERATED_TO_PIXELS_SQL),
    "gather_exemplars": (latents.gather_exemplars, latents.GATHER_EXEMPLARS_SQL),
    "check_concept_members": (latents.check_concept_members, latents.CHECK_CONCEPT_MEMBERS_SQL),
    "concept_centroids": (latents.concept_centroids, latents.CONCEPT_CENTROIDS_SQL),
    "concept_arithmetic": (latents.concept_arithmetic, latents.CONCEPT_ARITHMETIC_SQL),
    "jitter_latents": (latents.jitter_latents, latents.JITTER_LATENTS_SQL),
    "union_variants": (latents.union_variants, latents.UNION_VARIANTS_SQL),
    "suggest_exemplars": (latents.suggest_exemplars, latents.SUGGEST_EXEMPLARS_SQL),
    "exemplar_matrix": (latents.exemplar_matrix, latents.EXEMPLAR_MATRIX_SQL),
    "bce_from_logits": (scores.bce_from_logits, scores.BCE_FROM_LOGITS_SQL),
    "discriminator_loss": (scores.discriminator_loss, scores.DISCRIMINATOR_LOSS_SQL),
    "generator_loss": (scores.generator_loss, scores.GENERATOR_LOSS_SQL),
    "epoch_loss_summary": (scores.epoch_loss_summary, scores.EPOCH_LOSS_SUMMARY_SQL),
    "score_quality_report": (scores.score_quality_report, scores.SCORE_QUALITY_REPORT_SQL),
    "discriminator_auc": (scores.discriminator_auc, scores.DISCRIMINATOR_AUC_SQL),
    "near_duplicates": (scenes.near_duplicates, scenes.NEAR_DUPLICATES_SQL),
    "publish_scene_corpus": (publish.publish_scene_corpus, publish.PUBLISH_SCENE_CORPUS_SQL),
    "dedup_index_drift": (fingerprint_index.dedup_index_drift,
                          fingerprint_index.DEDUP_INDEX_DRIFT_SQL),
    "merge_fingerprint_index": (fingerprint_index.merge_fingerprint_index,
                                fingerprint_index.MERGE_FINGERPRINT_INDEX_SQL),
    "flatten_labels_rejects": (labelled.flatten_labels_rejects,
                               labelled.FLATTEN_LABELS_REJECTS_SQL),
    "gather_exemplars_rejects": (latents.gather_exemplars_rejects,
                                 latents.GATHER_EXEMPLARS_REJECTS_SQL),
    "prepare_labelled": (prepare.prepare_labelled, prepare.PREPARE_LABELLED_SQL),
    "prepare_labelled_rejects": (prepare.prepare_labelled_rejects,
                                 prepare.PREPARE_LABELLED_REJECTS_SQL),
    "prepare_labelled_profile": (prepare.prepare_labelled_profile,
                                 prepare.PREPARE_LABELLED_PROFILE_SQL),
    "prepare_scenes_quarantine": (prepare.scene_quarantine, prepare.PREPARE_SCENES_QUARANTINE_SQL),
    "prepare_unlabelled_quarantine": (prepare.prepare_unlabelled_quarantine,
                                      prepare.PREPARE_UNLABELLED_QUARANTINE_SQL),
    "prepare_grayscale_quarantine": (prepare.prepare_grayscale_quarantine,
                                     prepare.PREPARE_GRAYSCALE_QUARANTINE_SQL),
    "contact_sheets": (labelled.contact_sheets, labelled.CONTACT_SHEETS_SQL),
    "resize_bilinear": (scenes.resize_bilinear, scenes.RESIZE_BILINEAR_SQL),
    "resize_short_side": (scenes.resize_short_side, scenes.RESIZE_SHORT_SIDE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert spark_rows(job(spark, root)) == duckdb_rows(root, sql)
