"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, md5, regexp_replace


def deterministic_uuid(*columns: str) -> Column:
    """Build a name-based UUID (version 3 layout) from the given columns.

    Unlike a random UUID, it is stable across task and batch retries, so rewriting a row upserts
    it instead of creating a duplicate.
    """
    digest = md5(concat_ws(":", *columns))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
