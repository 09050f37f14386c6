"""Seeded draws of rows by ``doc_id``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_sample(share: float) -> Column:
    """True for about this share of all ``doc_id``s, the same ones each time.

    The whole 64-bit hash is compared, so even a few rows of billions are drawn.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit("sample"), "doc_id") < F.lit(int(share * 2**64) - 2**63)
