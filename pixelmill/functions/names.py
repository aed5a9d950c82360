"""File names of generated artifacts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def artifact_name(id_col="vec_id", prefix: str = "face_", digits: int = 4,
                  suffix: str = ".png") -> Column:
    """prefix + id zero-padded to at least ``digits`` digits + suffix; 7 gives face_0007.png
    and 12345 gives face_12345.png (long ids are never cut, unlike a fixed-width pad)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.format_string(f"{prefix}%0{digits}d{suffix}", c)
