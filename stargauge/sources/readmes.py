"""Landed README fetches -> decoded, capped text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs


def decode_readmes(readme_payloads: DataFrame) -> DataFrame:
    """``full_name``, ``fetched_at`` and the decoded ``readme_text`` of every landed row.

    Empty on NULL content or any decoding failure; never NULL. Copies stay.
    """
    return readme_payloads.select("full_name", "fetched_at",
                                  exprs.decode_base64_text(F.col("content")).alias("readme_text"))
