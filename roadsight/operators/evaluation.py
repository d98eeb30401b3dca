"""Measuring a detector against annotated frames: precision, recall and average precision per class."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsight.functions.boxes import BATCH_CLASSES
from roadsight.functions.messages import BOX_OK
from roadsight.operators.sequence import running_max_before
from roadsight.operators.tracks import iou
from roadsight.operators.vision import CORNERS, annotated_boxes

MIN_IOU = 0.5
#: Scores are added up within slices of this width first, so that a class with very many scores is not one task.
SCORE_SLICE = 1e-3


def match_boxes(predictions: list[tuple], truth: list[tuple], min_iou: float = MIN_IOU) -> list[bool]:
    """Whether each predicted box, taken in the given order, gets a true box of its own.

    It takes the free one that it overlaps most, the earlier of two equal ones.
    """
    free, hits = list(truth), []
    for box in predictions:
        overlaps = [0.0 if None in box else iou(box, other) for other in free]
        best = max(overlaps, default=0.0)
        hits.append(best >= min_iou)
        if hits[-1]:
            free.pop(overlaps.index(best))
    return hits


def _scored(examined: DataFrame) -> DataFrame:
    """Per frame and class the number of true boxes, and every prediction's score with whether it is right."""
    classes = F.explode(F.sequence(F.lit(0), F.lit(len(BATCH_CLASSES) - 1))).alias("class_id")
    usable = F.filter(F.coalesce("objects", F.array().cast(examined.schema["objects"].dataType)), lambda o: o["box_state"] == BOX_OK)
    named = F.filter(usable, lambda o: o["class_id"].isNotNull())
    frames = examined.where(F.col("found").isNotNull()).select(
        "found", annotated_boxes(named, F.col("width"), F.col("height")).alias("truth")).select("*", classes)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    predicted = F.filter(F.transform("found", lambda b, i: F.struct((-b["score"]).alias("order"), i.alias("i"), b.alias("b"))),
                         lambda p: (p["b"]["class_id"] == F.col("class_id")) & finite(p["order"]))
    corners = lambda b: F.array(*[b[c] for c in CORNERS])
    rows = frames.select(
        "class_id", F.transform(F.filter("truth", lambda t: t["class_id"] == F.col("class_id")), corners).alias("truth"),
        F.sort_array(predicted).alias("p")).select(
        "class_id", "truth", F.transform("p", lambda p: corners(p["b"])).alias("boxes"), F.transform("p", lambda p: -p["order"]).alias("scores"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [match_boxes([tuple(b) for b in boxes], [tuple(t) for t in truth]) for boxes, truth in zip(batch["boxes"], batch["truth"])]
            yield pd.DataFrame({"class_id": batch["class_id"], "truth": batch["truth"].map(len), "scores": batch["scores"], "hits": hits})

    return rows.where("size(truth) + size(boxes) > 0").mapInPandas(match, "class_id int, truth long, scores array<double>, hits array<boolean>")


def detector_evaluation(examined: DataFrame) -> DataFrame:
    """Per class with true or predicted boxes: their numbers, precision, recall and average precision at an overlap of a half.

    ``examined`` holds annotated frames as ``examine_frames`` returns them; frames
    on which the detector failed do not count. The average precision adds up, over
    the scores, the recall gained there times the best precision at that score or a lower one.
    """
    frames = _scored(examined)
    truth = frames.groupBy("class_id").agg(F.sum("truth").alias("truth"))
    scores = frames.select("class_id", F.inline(F.arrays_zip("scores", "hits"))).groupBy("class_id", F.col("scores").alias("score")).agg(
        F.count("*").alias("n"), F.count_if("hits").alias("tp"))
    scores = scores.withColumn("slice", F.floor(F.col("score") / SCORE_SLICE))
    slices = scores.groupBy("class_id", "slice").agg(F.sum("n").alias("n"), F.sum("tp").alias("tp"))
    higher = Window.partitionBy("class_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("class_id", "slice", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("n", "tp")])
    within = Window.partitionBy("class_id", "slice").orderBy(F.desc("score"))
    curve = scores.join(slices, ["class_id", "slice"]).withColumn(
        "precision", (F.col("tp_above") + F.sum("tp").over(within)) / (F.col("n_above") + F.sum("n").over(within)))
    curve = running_max_before(curve, ["class_id"], ["score"], "precision", F.col("slice"), "lower")
    found = curve.groupBy("class_id").agg(
        F.sum("n").alias("predictions"), F.sum("tp").alias("true_positives"),
        F.sum(F.col("tp") * F.greatest("precision", "lower")).alias("area"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return truth.join(found, "class_id", "left").select(
        "class_id", "truth", count("predictions").alias("predictions"), count("true_positives").alias("true_positives"),
        F.try_divide(count("true_positives"), count("predictions")).alias("precision"),
        F.try_divide(count("true_positives"), F.col("truth")).alias("recall"),
        F.try_divide(F.coalesce("area", F.lit(0.0)), F.col("truth")).alias("ap50"))
