"""Which texts hold passages that also occur elsewhere.

A cheap first pass for operations that remove repeated windows: it finds each
text's anchors that occur twice or more in the corpus. A window whose anchor
occurs once cannot repeat, and most of a corpus is ruled out this way before
any window is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_anchors(texts: DataFrame, anchors_of: Callable[[str | None], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The anchors of each text of (id, text) that the corpus repeats: (of_id, anchors), no row for texts without.

    ``anchors_of`` gives a text's distinct anchors and how often each occurs in
    it; two places in one text are a repeat as well. Counts are summed before they
    move, so an anchor that a large part of the texts shares costs no more
    than others.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, anchors, times = [], [], []
            for doc, text in zip(b["id"], b["text"], strict=True):
                found, n = anchors_of(text)
                ids.append(np.full(len(found), doc))
                anchors.append(found)
                times.append(n)
            if ids:
                yield pd.DataFrame({
                    "of_id": np.concatenate(ids),
                    "anchor": np.concatenate(anchors).astype(np.int64),
                    "n": np.concatenate(times).astype(np.int32),
                })

    found = texts.mapInPandas(find, f"of_id {texts.schema['id'].dataType.simpleString()}, anchor long, n int")
    repeated = found.groupBy("anchor").agg(F.sum("n").alias("times")).where("times > 1").select("anchor")
    return found.join(repeated, "anchor").groupBy("of_id").agg(F.collect_list("anchor").alias("anchors"))
