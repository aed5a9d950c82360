"""Labels of the labelled collection: checks, plain class numbers, per-class selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a label list is set aside, in the order they are checked.
LABEL_REASONS = ("null_label", "empty_label", "many_labels", "label_out_of_range")


def label_reason(label="label", classes: int = 10) -> Column:
    """First reason a label list is not exactly one class in 0 to classes - 1, else null."""
    lab = F.col(label) if isinstance(label, str) else label
    first = F.get(lab, 0)
    return (F.when(lab.isNull(), F.lit("null_label"))
            .when(F.size(lab) == 0, F.lit("empty_label"))
            .when(F.size(lab) > 1, F.lit("many_labels"))
            .when(first.isNull() | (first < 0) | (first > classes - 1),
                  F.lit("label_out_of_range")))


def plain_label(label="label", classes: int = 10) -> Column:
    """The single class of a well-formed label list, else null."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(label_reason(lab, classes).isNull(), F.get(lab, 0))


def named(column: str) -> Column:
    """A name compared ignoring case and surrounding white space."""
    return F.lower(F.trim(F.col(column)))


def dataset_rows(labelled: DataFrame, dataset: str, split: str | None = None) -> DataFrame:
    """Rows of one dataset (and split), names trimmed and compared ignoring case."""
    cond = named("dataset") == dataset.strip().lower()
    if split is not None:
        cond = cond & (named("split") == split.strip().lower())
    return labelled.where(cond)
