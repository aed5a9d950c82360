"""Contact sheets: images tiled row by row into square grids for review.

Images are numbered in a given order; sheet k holds numbers k*g^2 to k*g^2 + g^2 - 1, and the
cell of number p is row (p mod g^2) div g, column p mod g. A sheet is at most g^2 images, so
each group handed to the tiling function is small and bounded whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codecs import png_bytes
from ..functions.names import artifact_name
from ..sources.png_folder import write_png_folder
from .positions import with_positions

SHEET_SCHEMA = "sheet_id long, images int, height int, width int, pixels array<int>"


def tile(cells: Sequence[int], images: Sequence[np.ndarray], g: int, h: int, w: int,
         channels: int = 3) -> np.ndarray:
    """A (g*h, g*w, channels) sheet with image i copied into cell ``cells[i]``; empty is 0."""
    sheet = np.zeros((g * h, g * w, channels), dtype=np.int64)
    for cell, img in zip(cells, images):
        r, c = divmod(int(cell), g)
        sheet[r * h:(r + 1) * h, c * w:(c + 1) * w, :] = np.asarray(img).reshape(h, w, channels)
    return sheet


def _tiler(g: int, h: int, w: int, channels: int):
    def tile_group(pdf: pd.DataFrame) -> pd.DataFrame:
        sheet = tile(pdf["cell"].tolist(), pdf["pixels"].tolist(), g, h, w, channels)
        return pd.DataFrame({"sheet_id": [int(pdf["sheet_id"].iloc[0])],
                             "images": [len(pdf)], "height": [g * h], "width": [g * w],
                             "pixels": [sheet.ravel().astype(np.int32)]})
    return tile_group


def contact_sheets(images: DataFrame, order_cols: Sequence[str], g: int = 4, h: int = 32,
                   w: int = 32, channels: int = 3, pixels: str = "pixels",
                   keep: DataFrame | None = None) -> DataFrame:
    """One row per sheet: (sheet_id, images, height, width, pixels) of the tiled images.

    ``images`` holds ``order_cols`` (unique per image) and an h x w x channels pixel array.
    Positions are computed on the narrow order columns and joined back to the pixels. With ``keep``,
    a table of order columns, only these images are tiled.
    """
    if g < 1:
        raise ValueError(f"grid side must be at least 1, got {g}")
    order_cols = list(order_cols)
    pos = with_positions((images if keep is None else keep).select(*order_cols), order_cols)
    per_sheet = g * g
    placed = (pos.join(images.select(*order_cols, F.col(pixels).alias("pixels")), order_cols)
              .select(F.floor(F.col("pos") / per_sheet).cast("long").alias("sheet_id"),
                      (F.col("pos") % per_sheet).cast("int").alias("cell"), "pixels"))
    return placed.groupBy("sheet_id").applyInPandas(_tiler(g, h, w, channels), SHEET_SCHEMA)


def write_sheets(sheets: DataFrame, folder: str, prefix: str = "sheet_") -> DataFrame:
    """Encode each sheet as a PNG named ``prefix`` + sheet_id (4 digits at least) + '.png'
    and write it into ``folder``; returns the written (name, content) rows."""
    pngs = sheets.select(artifact_name("sheet_id", prefix=prefix).alias("name"),
                         png_bytes("height", "width", "pixels").alias("content")).checkpoint()
    write_png_folder(pngs, folder)
    return pngs
