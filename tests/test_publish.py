"""Publishing the scene corpus: outcomes, versions, and runs that are killed half-way."""

from __future__ import annotations

import pytest

from helpers import IMAGE_SCHEMA, scene_rows
from pixelmill.plans import publish


def picture(*bright):
    return 2, 4, 1, [200 if i in bright else 10 for i in range(8)]


@pytest.fixture()
def scenes(spark, scratch):
    rows = [(1, "Cat ", "train", picture(1)), (2, "cat", "TRAIN", picture(1)),
            (2, "cat", "TRAIN", picture(1)), (3, "dog", "train", picture(1)),
            (4, "cat", "validation", picture(1)), (5, "cat", "validation", picture(1)),
            (6, "cat", "validation", picture(2)), (7, None, None, picture(1)),
            (8, None, None, picture(1)), (9, "cat", "train", None)]
    spark.createDataFrame(scene_rows(rows), IMAGE_SCHEMA).write.parquet(f"{scratch}/scenes")
    return spark.read.parquet(f"{scratch}/scenes")


def test_outcomes_and_published_rows(spark, scenes, scratch):
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, f"{scratch}/out")
    for _ in range(2):
        counts = {tuple(r)[:2]: tuple(r)[2:] for r in publish.publish(scenes, f"{scratch}/out").collect()}
        # images, invalid, duplicates, leaked, published
        assert counts == {("cat", "train"): (3, 1, 1, 0, 1), ("dog", "train"): (1, 0, 0, 0, 1),
                          ("cat", "validation"): (3, 0, 1, 1, 1), (None, None): (2, 0, 1, 0, 1)}
        rows = publish.read_published(spark, f"{scratch}/out").collect()
        assert sorted((r.image_id, r.category, r.split) for r in rows) == [
            (1, "cat", "train"), (3, "dog", "train"), (6, "cat", "validation"), (7, None, None)]


def test_a_killed_run_leaves_the_old_version(spark, scenes, scratch, monkeypatch):
    publish.publish(scenes.where("image_id <= 3"), f"{scratch}/out")
    with monkeypatch.context() as patch:
        patch.setattr(publish.F, "current_timestamp", lambda: 1 / 0)  # ends between both writes
        with pytest.raises(ZeroDivisionError):
            publish.publish(scenes, f"{scratch}/out")
    assert {r.image_id for r in publish.read_published(spark, f"{scratch}/out").collect()} == {1, 3}
