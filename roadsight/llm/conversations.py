"""Conversations as one row each, with their turns in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_FIELDS = ("turn", "role", "text")


def gather_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (turn, role, text).

    Turns come in the order of their number, null first; rows with equal
    numbers are ordered by role, then text. Repeated rows stay, and rows with a
    null id form one conversation. Other columns are left out.
    """
    return rows.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(*TURN_FIELDS))).alias("turns"))
