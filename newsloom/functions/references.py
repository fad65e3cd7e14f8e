"""References headers as ordered reply edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.ids import clean_id


def reference_ids(references: Column) -> Column:
    """Cleaned referenced ids in header order: split on whitespace runs, clean each token as a
    Message-ID (no synthetic ids), drop tokens that clean to empty. Repeats are kept."""
    tokens = F.split(F.coalesce(references, F.lit("")), r"\s+")
    cleaned = F.transform(tokens, lambda t: clean_id(t))
    return F.filter(cleaned, lambda t: t != "")
