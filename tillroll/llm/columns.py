"""Column helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_CAPITALS, ASCII_SMALL = string.ascii_uppercase, string.ascii_lowercase
WHITE_SPACE = " \t\n\x0b\x0c\r"


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as ``id`` and ``text``, all other columns in the
    struct ``rest``, where their names clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.lit(None).cast("int")
    return docs.select(F.col("doc_id").alias("id"), "text", rest.alias("rest"))


def unpack(packed: DataFrame, docs: DataFrame, added: list[str]) -> DataFrame:
    """The columns of ``docs`` in their order, then the ``added`` ones."""
    places = {"doc_id": F.col("id"), "text": F.col("text")}
    return packed.select(
        *(places.get(c, F.col(f"rest.`{c}`") if c not in places else None).alias(c)
          for c in docs.columns if c not in added), *added)
