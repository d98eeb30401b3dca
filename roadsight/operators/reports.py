"""Batch traffic reports over the detections fact table.

* sliding one-minute windows every 30 s: vehicles and speeds per class, road density;
* daily summaries: distinct vehicles, mean speed, peak congestion hour, congestion hours;
* position heatmaps: a 50x50 grid of ground positions per camera and day.

Each report is an aggregation with partial (map-side) aggregation; joins
between reports are on small per-window or per-day tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.functions import timecols as TC
from roadsight.functions.boxes import BATCH_CLASSES
from roadsight.operators.geometry import BATCH_DEFAULT_ROAD_AREA
from roadsight.operators.joins import dimension_join
from roadsight.operators.sequence import ordered_rank, time_bucket
from roadsight.operators.tracks import UNTRACKED

WINDOW = "1 minute"
SLIDE = "30 seconds"
CONGESTED_PCT = 50.0
HEATMAP_BINS = 50
THIN_ABOVE = 3000


def sliding_window(ts: Column) -> Column:
    return F.window(ts, WINDOW, SLIDE)


def frame_road_density(det: DataFrame, camera_areas: DataFrame) -> DataFrame:
    """camera_id, event_time, overlap_sum, density_pct for each frame with detections."""
    per = det.groupBy("camera_id", "event_time").agg(F.sum("overlap_area").alias("overlap_sum"))
    per = dimension_join(per, camera_areas.select("camera_id", "batch_area"), "camera_id")
    area = F.coalesce("batch_area", F.lit(BATCH_DEFAULT_ROAD_AREA))
    return per.select("camera_id", "event_time", "overlap_sum",
                      F.when(area != 0, 100.0 * F.col("overlap_sum") / area).alias("density_pct"))


def window_class_stats(det: DataFrame) -> DataFrame:
    """Distinct tracks and their mean speed per class in each sliding window and camera.

    A window that holds only other classes, or boxes without a track, has a row of zeros.
    """
    d = det.select(
        sliding_window(F.col("event_time")).alias("w"), "camera_id", "class_id",
        "minute_bucket", "track_no", "avg_speed")
    tracks = d.groupBy("w", "camera_id", "class_id", "minute_bucket", "track_no").agg(
        F.first("avg_speed").alias("speed"))
    aggs = []
    for i, name in enumerate(BATCH_CLASSES):
        is_c = (F.col("class_id") == i) & (F.col("track_no") != UNTRACKED)
        aggs.append(F.count_if(is_c).alias(f"unique_{name}_count"))
        aggs.append(F.coalesce(F.avg(F.when(is_c, F.col("speed"))), F.lit(0.0)).alias(f"avg_speed_{name}_kmh"))
    out = tracks.groupBy("w", "camera_id").agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "camera_id", *[f"unique_{n}_count" for n in BATCH_CLASSES],
                      *[f"avg_speed_{n}_kmh" for n in BATCH_CLASSES])


def window_road_density(density: DataFrame) -> DataFrame:
    w = density.select(sliding_window(F.col("event_time")).alias("w"), "camera_id", "density_pct")
    return w.groupBy("w", "camera_id").agg(
        F.count("*").alias("frames"), F.avg("density_pct").alias("avg_density_pct")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "camera_id", "frames", "avg_density_pct")


def traffic_stats_1min(class_stats: DataFrame, window_density: DataFrame) -> DataFrame:
    return class_stats.join(window_density.drop("frames"), ["window_start", "window_end", "camera_id"])


def traffic_stats_1min_compat(det: DataFrame, window_density: DataFrame) -> DataFrame:
    """The one-minute report as first published: bare track numbers, and class speeds
    divided by the number of classes present in the window."""
    d = det.select(sliding_window(F.col("event_time")).alias("w"), "camera_id", "class_id", "track_no",
                   "avg_speed", *[F.col(c) for c in ("event_time", "log_partition", "log_offset", "obj_no")])
    groups = d.groupBy("w", "camera_id", "class_id", "track_no").agg(
        F.min_by("avg_speed", F.struct("event_time", "log_partition", "log_offset", "obj_no")).alias("speed"))
    per_class = groups.groupBy("w", "camera_id", "class_id").agg(
        F.count("*").alias("n"), F.avg("speed").alias("s"))
    aggs = [F.count_distinct("class_id").alias("_classes")]
    for i, name in enumerate(BATCH_CLASSES):
        is_c = F.col("class_id") == i
        aggs.append(F.coalesce(F.max(F.when(is_c, F.col("n"))), F.lit(0)).cast("long").alias(f"unique_{name}_count"))
        aggs.append(F.max(F.when(is_c, F.col("s"))).alias(f"_s_{name}"))
    wide = per_class.groupBy("w", "camera_id").agg(*aggs)
    out = wide.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "camera_id",
        *[f"unique_{n}_count" for n in BATCH_CLASSES],
        *[F.coalesce(F.col(f"_s_{n}") / F.col("_classes"), F.lit(0.0)).alias(f"avg_speed_{n}_kmh")
          for n in BATCH_CLASSES])
    return out.join(window_density.drop("frames"), ["window_start", "window_end", "camera_id"])


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", TC.utc_date(F.col("event_time")))


def congested_frames(density: DataFrame) -> DataFrame:
    c = _dated(density.where(F.col("density_pct") > CONGESTED_PCT))
    return c.withColumn("hour_of_day", TC.utc_hour(F.col("event_time"))).withColumn(
        "frac_hour", TC.frac_hour(F.col("event_time")))


def congested_hour_slots(density: DataFrame) -> DataFrame:
    return congested_frames(density).groupBy("camera_id", "event_date", "hour_of_day").agg(
        F.count("*").alias("congested_frames"))


def peak_congestion_hour(density: DataFrame) -> DataFrame:
    """Hour with the most congested frames (earliest on ties) and the last congested time of day."""
    slots = congested_frames(density).groupBy("camera_id", "event_date", "hour_of_day").agg(
        F.count("*").alias("n"), F.max("frac_hour").alias("last"))
    return slots.groupBy("camera_id", "event_date").agg(
        F.max_by("hour_of_day", F.struct(F.col("n"), -F.col("hour_of_day"))).cast("int").alias("peak_hour"),
        F.max("last").alias("last_congested_hour"))


def congestion_hours(density: DataFrame, fps: float = 1.0) -> DataFrame:
    c = congested_frames(density).groupBy("camera_id", "event_date").agg(
        F.count("*").alias("congested_frames"))
    return c.withColumn("congestion_hours", F.col("congested_frames") / F.lit(3600.0 * fps))


def daily_vehicle_totals(det: DataFrame) -> DataFrame:
    d = _dated(det)
    return d.groupBy("event_date", "camera_id").agg(
        F.count_distinct("minute_bucket", F.when(F.col("track_no") != UNTRACKED, F.col("track_no"))).alias("total_vehicles_all_types"),
        F.avg("avg_speed").alias("avg_speed_day"))


def traffic_daily_summary(det: DataFrame, density: DataFrame, fps: float = 1.0) -> DataFrame:
    daily = daily_vehicle_totals(det)
    peak = peak_congestion_hour(density).select("camera_id", "event_date", "peak_hour")
    hours = congestion_hours(density, fps).select("camera_id", "event_date", "congestion_hours")
    return (daily.join(peak, ["camera_id", "event_date"], "left")
            .join(hours, ["camera_id", "event_date"], "left")
            .select("event_date", "camera_id", "total_vehicles_all_types", "avg_speed_day",
                    "peak_hour", "congestion_hours"))


def traffic_daily_summary_compat(det: DataFrame, density: DataFrame) -> DataFrame:
    """The daily summary as first published: bare track numbers, the last congested
    time of day as peak hour, one frame counted as one second."""
    d = _dated(det)
    daily = d.groupBy("event_date", "camera_id").agg(
        F.count_distinct("track_no").alias("total_vehicles_all_types"),
        F.avg("avg_speed").alias("avg_speed_day"))
    peak = peak_congestion_hour(density).select(
        "camera_id", "event_date", F.col("last_congested_hour").alias("peak_hour"))
    hours = congestion_hours(density, 1.0).select("camera_id", "event_date", "congestion_hours")
    return (daily.join(peak, ["camera_id", "event_date"], "left")
            .join(hours, ["camera_id", "event_date"], "left")
            .select("event_date", "camera_id", "total_vehicles_all_types", "avg_speed_day",
                    "peak_hour", "congestion_hours"))


def approx_daily_distinct_vehicles(det: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct tracks per camera and day from mergeable HLL sketches (about 0.8% error)."""
    d = _dated(det).withColumn("_track", F.concat_ws(
        ":", F.col("minute_bucket").cast("string"), F.col("track_no").cast("string")))
    return d.groupBy("event_date", "camera_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_track", lg_config_k)).alias("approx_vehicles"),
        F.count("*").alias("detections"))


def _positions(det: DataFrame) -> DataFrame:
    return _dated(det.where(F.col("world_x").isNotNull() & F.col("world_y").isNotNull()))


def position_heatmap(det: DataFrame, bins: int = HEATMAP_BINS) -> DataFrame:
    """Counts of ground positions per cell of a bins x bins grid over each camera-day's range."""
    p = _positions(det)
    bounds = p.groupBy("camera_id", "event_date").agg(
        F.min("world_x").alias("x_lo"), F.max("world_x").alias("x_hi"),
        F.min("world_y").alias("y_lo"), F.max("world_y").alias("y_hi"))
    p = dimension_join(p, bounds, ["camera_id", "event_date"], how="inner")

    def bin_of(v: str, lo: str, hi: str) -> Column:
        same = F.col(hi) == F.col(lo)
        low = F.when(same, F.col(lo) - 0.5).otherwise(F.col(lo))
        high = F.when(same, F.col(hi) + 0.5).otherwise(F.col(hi))
        return F.least(F.floor(bins * (F.col(v) - low) / (high - low)), F.lit(bins - 1)).cast("int")

    cells = p.select("event_date", "camera_id", bin_of("world_x", "x_lo", "x_hi").alias("bin_x"),
                     bin_of("world_y", "y_lo", "y_hi").alias("bin_y"))
    return cells.groupBy("event_date", "camera_id", "bin_x", "bin_y").agg(F.count("*").alias("n"))


def thinned_heatmap_positions(det: DataFrame, limit: int = THIN_ABOVE, bucket_seconds: int = 300) -> DataFrame:
    """Groups of more than ``limit`` points keep every second point (odd ranks) once."""
    p = _positions(det)
    sizes = p.groupBy("camera_id", "event_date").agg(F.count("*").alias("_size"))
    p = dimension_join(p, sizes, ["camera_id", "event_date"], how="inner")
    order = ["event_time", "log_partition", "log_offset", "obj_no"]
    small = p.where(F.col("_size") <= limit)
    large = ordered_rank(p.where(F.col("_size") > limit), ["camera_id", "event_date"], order,
                         time_bucket(F.col("event_time"), bucket_seconds))
    kept = small.unionByName(large.where(F.col("rank") % 2 == 1).drop("rank"))
    return kept.select("log_partition", "log_offset", "obj_no", "camera_id", "event_date",
                       "world_x", "world_y")


def heatmap_catalog(grid: DataFrame) -> DataFrame:
    g = grid.groupBy("camera_id", "event_date").agg(F.sum("n").alias("points"))
    return g.select(
        F.date_format("event_date", "yyyy-MM-dd").alias("date"), "camera_id",
        F.concat(F.lit("reports/heatmaps/"), F.col("camera_id"), F.lit("_"),
                 F.date_format("event_date", "yyyyMMdd")).alias("heatmap_url"),
        F.lit("Heatmap").alias("description"), F.col("points").cast("long").alias("points"))


def approx_speed_percentiles(box_speeds: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Median and 90th percentile of matched live box speeds per camera and day."""
    s = _dated(box_speeds.where(F.col("matched") & F.col("speed_kmh").isNotNull()))
    q = F.percentile_approx("speed_kmh", [0.5, 0.9], accuracy)
    return s.groupBy("camera_id", "event_date").agg(F.count("*").alias("n"), q.alias("q")).select(
        "camera_id", "event_date", "n", F.col("q")[0].alias("p50_kmh"), F.col("q")[1].alias("p90_kmh"))


def write_report(df: DataFrame, path: str, date_col: str = "event_date",
                 as_timestamp: bool = False, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write a report partitioned by date, replacing only the dates it covers.

    Write errors propagate. ``as_timestamp`` stores the date as a midnight
    timestamp for stores without a date type. ``options`` go to the writer of
    ``fmt``, such as the connection of a database.
    """
    out = df
    if as_timestamp:
        out = out.withColumn(f"{date_col}_ts", F.col(date_col).cast("timestamp"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col).format(fmt).options(**(options or {})).save(path))
