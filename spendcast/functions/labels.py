"""Display labels of series and their inverse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = "__"
NULL_LABEL = "nan"


def series_label(*cols: str | Column) -> Column:
    """The dimension values joined by two underscores, a null written as ``nan``."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(NULL_LABEL)) for c in cols]
    return F.concat_ws(LABEL_SEPARATOR, *parts)


def split_label(label: str | Column, names: list[str]) -> list[Column]:
    """Cut a label at its first ``len(names) - 1`` separators; the last piece keeps the rest.

    Missing pieces are null; the text ``nan`` stays as it is.
    """
    col = F.col(label) if isinstance(label, str) else label
    pieces = F.split(col, LABEL_SEPARATOR, len(names))
    return [F.get(pieces, i).alias(name) for i, name in enumerate(names)]
