"""Line validation: which fields of a raw trip line break the stored table's rules."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tripgrid.schemas import MAX_TEXT_LENGTH

# Field names in the order their failures are reported.
REASON_ORDER = ["region", "datasource", "origin_coord", "destination_coord", "datetime"]


def text_is_valid(text: Column, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """Present, non-empty and at most ``max_length`` characters.

    Spaces and case are data, not errors: ``' A '`` is a valid region.
    """
    return F.coalesce((F.length(text) > 0) & (F.length(text) <= max_length), F.lit(False))
