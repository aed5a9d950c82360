"""End-to-end presets at sf0.1: full batches, each (batch, slot) once, and the errors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pixelmill.plans import labelled, prepare
from pixelmill.sources.files import NoImageFiles


@pytest.fixture(scope="module")
def root01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("job,id_col", [
    (prepare.prepare_scenes, "image_id"), (prepare.prepare_faces, "path"),
    (prepare.prepare_cropped, "path"), (prepare.prepare_unlabelled, "image_id"),
    (prepare.prepare_balanced, "image_id"), (prepare.prepare_grayscale, "image_id")])
def test_full_batches(spark, root01, job, id_col):
    rows = job(spark, root01).collect()
    assert len(rows) % 128 == 0 and rows
    assert len({(r.batch_id, r.slot) for r in rows}) == len(rows)
    assert len({r[id_col] for r in rows}) == len(rows)
    assert all(-1.0 <= v <= 1.0 for v in rows[0].pixels)


def test_unshuffled_batches_follow_ids_and_paths(spark, root01):
    rows = prepare.prepare_unshuffled(spark, root01, b=16).drop("pixels").collect()
    assert {r.dataset for r in rows} == {"objects", "digits", "handwritten"}
    for name in ("objects", "digits", "handwritten"):
        part = sorted((r.image_id, r.batch_id * 16 + r.slot) for r in rows if r.dataset == name)
        assert [pos for _, pos in part] == list(range(len(part))) and len(part) % 16 == 0
    faces = prepare.prepare_faces(spark, root01, b=16, shuffle=False).drop("pixels").collect()
    placed = sorted((r.path, r.batch_id * 16 + r.slot) for r in faces)
    assert placed and [pos for _, pos in placed] == list(range(len(placed)))


def test_balanced_sample_quota(spark, root01):
    rows = labelled.balanced_sample(spark, root01, num_labeled=25).collect()
    per_class = {}
    for r in rows:
        per_class[r.label] = per_class.get(r.label, 0) + 1
    assert max(per_class.values()) <= 2 and len(rows) <= 20


def test_errors(spark, root01):
    with pytest.raises(ValueError, match="bogus"):
        prepare.prepare_by_name(spark, root01, "bogus")
    with pytest.raises(ValueError, match="folder"):
        prepare.prepare_by_name(spark, root01, "FACES")
    with pytest.raises(ValueError, match="holdout"):
        prepare.prepare_balanced(spark, root01, split="holdout")
    with pytest.raises(ValueError, match="validation"):
        labelled.scan_dataset_split(spark, root01, "objects", "validation")
    with pytest.raises(NoImageFiles):
        prepare.prepare_faces(spark, root01, folder="/no/such/folder")


def test_by_name_matches_preset(spark, root01):
    a = prepare.prepare_by_name(spark, root01, "CIFAR10").collect()
    b = prepare.prepare_unlabelled(spark, root01).collect()
    assert sorted((r.id, r.batch_id, r.slot) for r in a) == \
        sorted((str(r.image_id), r.batch_id, r.slot) for r in b)


def _brute_normalize(values):
    return (np.float32(np.asarray(values, dtype=np.float64) / 127.5) - np.float32(1.0)).astype(
        np.float32)
