"""DuckDB SQL stating what some jobs return, written independently of the
Spark code (DuckDB's own JSON functions and window functions). Tables are
expected as views under their own names. Tests compare each job with it."""

# Frames: log rows whose value is valid JSON with a string camera_id, with the
# decoded fields the jobs use.
FRAMES_CTE = r"""
WITH msgs AS (
  SELECT log_partition, log_offset, log_time, msg_key,
         CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value)::JSON END AS js
  FROM frame_log
), tagged AS (
  SELECT *, coalesce(json_type(js, '$.camera_id') = 'VARCHAR', false) AS ok FROM msgs
), frames AS (
  SELECT log_partition, log_offset, log_time,
         json_extract_string(js, '$.camera_id') AS camera_id,
         json_extract_string(js, '$.image_id') AS image_id,
         CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.timestamp') END AS raw_time,
         json_type(js, '$.image') = 'VARCHAR' AS has_image_raw,
         CASE WHEN json_type(js, '$.objects') = 'ARRAY' THEN json_extract(js, '$.objects[*]') END AS objs
  FROM tagged WHERE ok
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
              THEN TRY_CAST(replace(raw_time, 'Z', '') AS TIMESTAMP) END AS event_time,
         coalesce(has_image_raw, false) AS has_image
  FROM frames
)
"""

PARSE_FRAME_LOG_SQL = FRAMES_CTE + r"""
SELECT m.log_partition, m.log_offset, m.log_time,
       CASE WHEN t.log_offset IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       t.camera_id, t.image_id, t.event_time, t.has_image,
       CAST(len(t.objs) AS INTEGER) AS n_objects
FROM msgs m LEFT JOIN timed t USING (log_partition, log_offset)
"""

FRAME_EVENT_TIMES_SQL = FRAMES_CTE + r"""
SELECT log_partition, log_offset, camera_id, raw_time, event_time,
       CASE WHEN raw_time IS NULL THEN 'null'
            WHEN event_time IS NULL THEN 'invalid'
            WHEN strpos(raw_time, '.') > 0 THEN 'fraction'
            ELSE 'whole_second' END AS time_kind
FROM timed
"""

DEDUPLICATED_FRAMES_SQL = FRAMES_CTE + r"""
SELECT camera_id, image_id,
       arg_min(log_partition, (log_time, log_partition, log_offset)) AS kept_partition,
       arg_min(log_offset, (log_time, log_partition, log_offset)) AS kept_offset,
       count(*) AS copies, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM timed WHERE camera_id IS NOT NULL AND image_id IS NOT NULL
GROUP BY camera_id, image_id
"""

LATE_FRAMES_SQL = FRAMES_CTE + r"""
, prior AS (
  SELECT *, max(event_time) OVER (PARTITION BY camera_id ORDER BY log_time, log_partition, log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM timed WHERE camera_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT log_partition, log_offset, camera_id, image_id, event_time, prior_max,
       (epoch_us(prior_max) - epoch_us(event_time)) / 1e6 AS lateness_s
FROM prior WHERE prior_max > event_time
"""

FRAME_GAPS_SQL = FRAMES_CTE + r"""
, t AS (SELECT DISTINCT camera_id, event_time FROM timed WHERE camera_id IS NOT NULL AND event_time IS NOT NULL)
, g AS (SELECT camera_id, lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) AS gap_start,
               event_time AS gap_end FROM t)
SELECT camera_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) >= 20000000
"""

PARTITION_SKEW_REPORT_SQL = r"""
SELECT log_partition, count(*) AS messages, count(DISTINCT msg_key) AS keys,
       count(*) / sum(count(*)) OVER () AS share,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       min(log_time) AS first_time, max(log_time) AS last_time
FROM frame_log GROUP BY log_partition
"""

CAMERA_SEND_STATS_SQL = r"""
SELECT camera_id, count(*) AS frames, avg(send_s) AS avg_send_s, min(send_s) AS min_send_s,
       max(send_s) AS max_send_s, count(*) FILTER (WHERE send_s > 0.05) AS blocked,
       coalesce(sum(send_s) FILTER (WHERE send_s > 0.05), 0.0) AS blocked_s,
       100.0 * count(*) FILTER (WHERE send_s > 0.05) / count(*) AS blocked_pct,
       count(*) FILTER (WHERE send_s > 0.2) AS slow
FROM send_log WHERE send_s IS NOT NULL GROUP BY camera_id
"""

INGEST_SUMMARY_SQL = r"""
SELECT run_id, count(DISTINCT camera_id) AS cameras, count(*) AS frames, avg(send_s) AS avg_send_s,
       max(send_s) AS max_send_s, count(*) FILTER (WHERE send_s > 0.05) AS blocked,
       100.0 * count(*) FILTER (WHERE send_s > 0.05) / count(*) AS blocked_pct,
       count(*) FILTER (WHERE send_s > 0.2) AS slow,
       (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6 AS elapsed_s,
       CASE WHEN max(sent_at) > min(sent_at)
            THEN count(*) / ((epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6) END AS frames_per_s
FROM send_log WHERE send_s IS NOT NULL GROUP BY run_id
"""

SEND_LATENCY_PERCENTILES_SQL = r"""
WITH s AS (SELECT run_id, list_sort(list(send_s)) AS v FROM send_log WHERE send_s IS NOT NULL GROUP BY run_id)
SELECT run_id, len(v) AS n,
       v[CAST(floor(len(v) * 0.50) AS BIGINT) + 1] AS p50_s,
       v[CAST(floor(len(v) * 0.95) AS BIGINT) + 1] AS p95_s,
       v[CAST(floor(len(v) * 0.99) AS BIGINT) + 1] AS p99_s
FROM s
"""

TRAINING_RUN_METRICS_SQL = r"""
WITH f AS (SELECT run_id, max(epoch) AS final_epoch, count(*) AS epochs_logged FROM epoch_metrics GROUP BY run_id)
SELECT f.run_id, f.final_epoch, f.epochs_logged,
       coalesce(max(e.train_box_loss), 0.0) AS train_box_loss, coalesce(max(e.train_cls_loss), 0.0) AS train_cls_loss,
       coalesce(max(e.train_dfl_loss), 0.0) AS train_dfl_loss, coalesce(max(e.val_box_loss), 0.0) AS val_box_loss,
       coalesce(max(e.precision), 0.0) AS precision, coalesce(max(e.recall), 0.0) AS recall,
       coalesce(max(e.map50), 0.0) AS map50, coalesce(max(e.map50_95), 0.0) AS map50_95
FROM f JOIN epoch_metrics e ON e.run_id = f.run_id AND e.epoch = f.final_epoch
GROUP BY f.run_id, f.final_epoch, f.epochs_logged
"""

TRAINING_CONVERGENCE_SQL = r"""
WITH m AS (SELECT * FROM epoch_metrics WHERE map50_95 IS NOT NULL),
best AS (SELECT run_id, arg_max(epoch, (map50_95, -epoch)) AS best_epoch, max(map50_95) AS best_map50_95,
                max(epoch) AS final_epoch FROM m GROUP BY run_id),
res AS (SELECT run_id, count(*) > count(DISTINCT epoch) AS resumed FROM epoch_metrics GROUP BY run_id)
SELECT b.run_id, b.best_epoch, b.best_map50_95, b.final_epoch, b.best_epoch = b.final_epoch AS ended_at_best,
       r.resumed
FROM best b JOIN res r USING (run_id)
"""

MESSAGE_PARTITION_ROUTING_SQL = r"""
WITH c AS (SELECT DISTINCT camera_id FROM frame_store),
n AS (SELECT camera_id,
             CASE WHEN strpos(camera_id, '_') > 0 THEN regexp_replace(split_part(camera_id, '_', 2), '^\s+|\s+$', '', 'g') END AS txt
      FROM c)
SELECT camera_id,
       CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+') THEN TRY_CAST(txt AS BIGINT) END AS number,
       CAST(coalesce(((CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+') THEN TRY_CAST(txt AS BIGINT) END - 1) % 10 + 10)
                     % 10, 0) AS INTEGER) AS log_partition
FROM n
"""

SELECT_CAMERA_SET_SQL = r"""
SELECT camera_id, image_id, CAST(coalesce(len(boxes), 0) AS INTEGER) AS n_boxes
FROM frame_store WHERE camera_id IN ('cam_01', 'cam_02', 'cam_03', 'cam_04', 'cam_05', 'cam_06', 'cam_07',
                                     'cam_08', 'cam_09', 'cam_10')
"""

# One row per element of a non-empty object list, with its box state.
BOXES_CTE = FRAMES_CTE + r"""
, elems AS (
  SELECT log_partition, log_offset, log_time, camera_id, image_id, event_time,
         unnest(objs) AS e, unnest(range(len(objs))) AS obj_no
  FROM timed WHERE len(objs) > 0
), boxes AS (
  SELECT *,
         CASE WHEN json_type(e) = 'NULL' THEN 'null_object'
              WHEN json_type(e, '$.bbox') IS NULL OR json_type(e, '$.bbox') = 'NULL'
                   OR (json_type(e, '$.bbox') = 'ARRAY' AND json_array_length(e, '$.bbox') = 0) THEN 'no_box'
              WHEN json_type(e, '$.bbox') = 'ARRAY' AND json_array_length(e, '$.bbox') = 4
                   AND list_bool_and(list_transform(json_extract(e, '$.bbox[*]'),
                                                    lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
                   THEN 'ok'
              ELSE 'bad_box' END AS box_state,
         CASE WHEN json_type(e) <> 'NULL' THEN TRY_CAST(json_extract_string(e, '$.class_id') AS INTEGER) END
           AS class_id
  FROM elems
), ok_boxes AS (
  SELECT *, CAST(json_extract(e, '$.bbox[0]') AS FLOAT) AS xc, CAST(json_extract(e, '$.bbox[1]') AS FLOAT) AS yc,
            CAST(json_extract(e, '$.bbox[2]') AS FLOAT) AS w, CAST(json_extract(e, '$.bbox[3]') AS FLOAT) AS h
  FROM boxes WHERE box_state = 'ok'
)
"""

FRAME_BOXES_SQL = BOXES_CTE + r"""
SELECT b.log_partition, b.log_offset, CAST(b.obj_no AS INTEGER) AS obj_no, b.camera_id, b.event_time, b.class_id,
       b.box_state, o.xc, o.yc, o.w, o.h
FROM boxes b LEFT JOIN ok_boxes o USING (log_partition, log_offset, obj_no)
"""

BOX_PIXEL_SIZES_SQL = BOXES_CTE + r"""
SELECT log_partition, log_offset, CAST(obj_no AS INTEGER) AS obj_no,
       CAST(trunc(CAST(xc AS DOUBLE) * 1280) AS INTEGER) AS cx,
       CAST(trunc(CAST(yc AS DOUBLE) * 720) AS INTEGER) AS cy,
       CAST(trunc(CAST(w AS DOUBLE) * 1280) AS INTEGER) AS w_px,
       CAST(trunc(CAST(h AS DOUBLE) * 720) AS INTEGER) AS h_px,
       CAST(trunc(CAST(w AS DOUBLE) * 1280) AS BIGINT) * CAST(trunc(CAST(h AS DOUBLE) * 720) AS BIGINT) AS area_px
FROM ok_boxes
"""

FRAME_STATES_CTE = BOXES_CTE + r"""
, per_frame AS (
  SELECT log_partition, log_offset,
         bool_or(box_state IN ('null_object', 'bad_box')) AS broken,
         bool_or(box_state = 'null_object') AS has_null,
         count(*) FILTER (WHERE box_state = 'ok') AS usable,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 0) AS c0,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 1) AS c1,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 2) AS c2,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 3) AS c3
  FROM boxes GROUP BY log_partition, log_offset
), validity AS (
  SELECT t.log_partition, t.log_offset, t.camera_id,
         CASE WHEN coalesce(len(t.objs), 0) = 0 THEN 'empty' WHEN p.broken THEN 'error' ELSE 'ok' END AS validity,
         p.has_null, p.usable, p.c0, p.c1, p.c2, p.c3
  FROM timed t LEFT JOIN per_frame p USING (log_partition, log_offset)
)
"""

FRAME_VALIDITY_SQL = FRAME_STATES_CTE + r"""
SELECT log_partition, log_offset, camera_id, validity,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(usable, 0) AS INTEGER) END AS usable_boxes,
       CASE WHEN validity = 'error' THEN CASE WHEN has_null THEN 'null_object' ELSE 'bad_box' END END AS reason
FROM validity
"""

FRAME_CLASS_COUNTS_SQL = FRAME_STATES_CTE + r"""
SELECT log_partition, log_offset,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c0, 0) AS INTEGER) END AS count_motorbike,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c1, 0) AS INTEGER) END AS count_car,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c2, 0) AS INTEGER) END AS count_bus,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c3, 0) AS INTEGER) END AS count_container
FROM validity
"""

UNKNOWN_CLASS_BOXES_SQL = BOXES_CTE + r"""
SELECT camera_id, class_id, count(*) AS boxes, count(DISTINCT (log_partition, log_offset)) AS frames,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM boxes WHERE box_state = 'ok' AND (class_id IS NULL OR class_id NOT BETWEEN 0 AND 3)
GROUP BY camera_id, class_id
"""

INPUT_CENSUS_SQL = FRAME_STATES_CTE + r"""
SELECT (SELECT count(*) FROM frame_log) AS messages,
       (SELECT count(*) FROM frame_log) - count(*) AS rejected,
       count(*) AS frames, count(DISTINCT camera_id) AS cameras,
       count(*) FILTER (WHERE validity = 'empty') AS empty_frames,
       CAST(coalesce(sum(usable), 0) AS BIGINT) AS boxes,
       (SELECT count(*) FROM timed WHERE has_image) AS images
FROM validity
HAVING (SELECT count(*) FROM frame_log) > 0
"""

BATCH_PROGRESS_SQL = r"""
WITH p AS (SELECT query_id, run_id, batch_id, progress::JSON AS j FROM query_progress)
SELECT query_id, run_id, batch_id,
       TRY_CAST(replace(json_extract_string(j, '$.timestamp'), 'Z', '') AS TIMESTAMP) AS event_time,
       CAST(coalesce(TRY_CAST(json_extract_string(j, '$.numInputRows') AS BIGINT), 0) AS BIGINT) AS num_input_rows,
       coalesce(TRY_CAST(json_extract_string(j, '$.inputRowsPerSecond') AS DOUBLE), 0.0) AS input_rate,
       coalesce(TRY_CAST(json_extract_string(j, '$.processedRowsPerSecond') AS DOUBLE), 0.0) AS process_rate,
       coalesce(TRY_CAST(json_extract_string(j, '$.durationMs.triggerExecution') AS BIGINT), 0) AS trigger_execution_ms,
       coalesce(TRY_CAST(json_extract_string(j, '$.durationMs.addBatch') AS BIGINT), 0) AS add_batch_ms,
       coalesce(TRY_CAST(json_extract_string(j, '$.durationMs.getBatch') AS BIGINT), 0) AS get_batch_ms,
       CAST(coalesce(list_sum(list_transform(json_extract(j, '$.durationMs.*'), lambda x: TRY_CAST(x AS BIGINT))), 0)
            AS BIGINT) AS total_duration_ms,
       CAST(coalesce(json_array_length(j, '$.sources'), 0) AS INTEGER) AS n_sources
FROM p
"""

FRAME_TIME_BUCKETS_SQL = FRAMES_CTE + r"""
SELECT log_partition, log_offset, event_time,
       CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) AS minute_bucket,
       CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       (epoch_us(event_time) % 86400000000) / 3600000000.0 AS frac_hour
FROM timed WHERE event_time IS NOT NULL
"""

CLASS_MIX_DAILY_SQL = BOXES_CTE + r"""
, g AS (SELECT camera_id, CAST(event_time AS DATE) AS event_date, class_id, count(*) AS boxes
        FROM boxes WHERE box_state = 'ok' AND event_time IS NOT NULL GROUP BY ALL)
SELECT camera_id, event_date, class_id, boxes, boxes / sum(boxes) OVER (PARTITION BY camera_id, event_date) AS share
FROM g
"""

# Previous usable frame per camera and the pixel centres of usable boxes.
LINKS_CTE = FRAME_STATES_CTE + r"""
, usable AS (
  SELECT t.log_partition, t.log_offset, t.log_time, t.camera_id, t.event_time
  FROM timed t JOIN validity v USING (log_partition, log_offset)
  WHERE v.validity = 'ok' AND t.event_time IS NOT NULL
), links AS (
  SELECT *, lag(log_partition) OVER w AS prev_partition, lag(log_offset) OVER w AS prev_offset,
            (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS dt_s
  FROM usable
  WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, log_time, log_partition, log_offset)
), centres AS (
  SELECT log_partition, log_offset, CAST(obj_no AS INTEGER) AS obj_no, class_id,
         CAST(trunc(CAST(xc AS DOUBLE) * 1280) AS INTEGER) AS cx,
         CAST(trunc(CAST(yc AS DOUBLE) * 720) AS INTEGER) AS cy
  FROM ok_boxes
), matches AS (
  SELECT c.log_partition, c.log_offset, c.obj_no, c.class_id, l.dt_s,
         min(sqrt(power(c.cx - p.cx, 2) + power(c.cy - p.cy, 2))) AS d_px
  FROM links l JOIN centres c USING (log_partition, log_offset)
  LEFT JOIN centres p ON p.log_partition = l.prev_partition AND p.log_offset = l.prev_offset
                      AND p.class_id IS NOT DISTINCT FROM c.class_id
  WHERE l.dt_s > 0.01 AND l.dt_s < 20
  GROUP BY c.log_partition, c.log_offset, c.obj_no, c.class_id, l.dt_s
), speeds AS (
  SELECT *, coalesce(d_px < 400, false) AS matched,
         CASE WHEN d_px < 2 THEN 0.0 WHEN d_px < 400 THEN d_px / 20 / dt_s * 3.6 END AS speed_kmh
  FROM matches
)
"""

PREVIOUS_FRAME_LINK_SQL = LINKS_CTE + r"""
SELECT log_partition, log_offset, camera_id, event_time, prev_partition, prev_offset, dt_s,
       coalesce(dt_s > 0.01 AND dt_s < 20, false) AS linked
FROM links
"""

BOX_NEAREST_MATCH_SPEEDS_SQL = LINKS_CTE + r"""
SELECT log_partition, log_offset, obj_no, class_id, d_px, matched, speed_kmh FROM speeds
"""

FRAME_CLASS_SPEEDS_SQL = LINKS_CTE + r"""
, per AS (
  SELECT log_partition, log_offset,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 0) AS s0,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 1) AS s1,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 2) AS s2,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 3) AS s3
  FROM speeds GROUP BY log_partition, log_offset
)
SELECT v.log_partition, v.log_offset,
       CASE WHEN v.validity <> 'error' THEN coalesce(round(p.s0, 2), 0.0) END AS speed_motorbike,
       CASE WHEN v.validity <> 'error' THEN coalesce(round(p.s1, 2), 0.0) END AS speed_car,
       CASE WHEN v.validity <> 'error' THEN coalesce(round(p.s2, 2), 0.0) END AS speed_bus,
       CASE WHEN v.validity <> 'error' THEN coalesce(round(p.s3, 2), 0.0) END AS speed_container
FROM validity v LEFT JOIN per p USING (log_partition, log_offset)
"""

TRAIN_VAL_SPLIT_SQL = r"""
SELECT camera_id, image_id, kept_partition, kept_offset,
       CASE WHEN row_number() OVER (PARTITION BY camera_id ORDER BY image_id) <= 100 THEN 'val' ELSE 'train' END
         AS split
FROM (""" + DEDUPLICATED_FRAMES_SQL + ")"

PROGRESS_CTE = "WITH bp AS (" + BATCH_PROGRESS_SQL + ")"

LAGGING_BATCHES_SQL = PROGRESS_CTE + r"""
SELECT run_id, batch_id, num_input_rows, input_rate, process_rate, input_rate - process_rate AS gap,
       process_rate / input_rate AS ratio
FROM bp WHERE num_input_rows > 0 AND input_rate > 0 AND process_rate > 0 AND process_rate < 0.8 * input_rate
"""

FIRST_DATA_BATCHES_SQL = PROGRESS_CTE + r"""
, d AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS seq,
               count(*) OVER (PARTITION BY run_id) AS total FROM bp WHERE num_input_rows > 0)
SELECT run_id, CAST(seq AS INTEGER) AS seq, batch_id, num_input_rows, process_rate,
       CAST(greatest(total - 10, 0) AS BIGINT) AS remaining
FROM d WHERE seq <= 10
"""

CUMULATIVE_PROGRESS_SQL = PROGRESS_CTE + r"""
, f AS (SELECT run_id, min(batch_id) AS first_batch FROM bp WHERE num_input_rows > 0 GROUP BY run_id)
, r AS (
  SELECT bp.run_id, bp.batch_id,
         CAST(sum(num_input_rows) OVER w AS BIGINT) AS running_rows,
         count(*) OVER w AS batches_since_first,
         (epoch_us(event_time) - epoch_us(first_value(event_time) OVER w)) / 1e6 AS elapsed_s
  FROM bp JOIN f ON bp.run_id = f.run_id AND bp.batch_id >= f.first_batch
  WINDOW w AS (PARTITION BY bp.run_id ORDER BY bp.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, batch_id, running_rows, batches_since_first, elapsed_s,
       CASE WHEN elapsed_s <> 0 THEN running_rows / elapsed_s END AS overall_rate
FROM r
"""

STREAM_RUN_SUMMARY_SQL = PROGRESS_CTE + r"""
SELECT run_id,
       count(*) FILTER (WHERE num_input_rows > 0) AS data_batches,
       count(*) FILTER (WHERE num_input_rows <= 0) AS empty_batches,
       min(batch_id) FILTER (WHERE num_input_rows > 0) AS first_data_batch,
       max(batch_id) FILTER (WHERE num_input_rows > 0) AS last_data_batch,
       CAST(sum(num_input_rows) FILTER (WHERE num_input_rows > 0) AS BIGINT) AS total_rows,
       sum(num_input_rows) FILTER (WHERE num_input_rows > 0) / count(*) FILTER (WHERE num_input_rows > 0)
         AS mean_rows,
       CAST(sum(trigger_execution_ms) FILTER (WHERE num_input_rows > 0) AS BIGINT) AS total_trigger_ms,
       avg(trigger_execution_ms) FILTER (WHERE num_input_rows > 0) AS mean_trigger_ms,
       avg(add_batch_ms) FILTER (WHERE num_input_rows > 0) AS mean_add_batch_ms,
       avg(process_rate) FILTER (WHERE num_input_rows > 0) AS avg_process_rate,
       max(process_rate) FILTER (WHERE num_input_rows > 0) AS peak_process_rate,
       min(process_rate) FILTER (WHERE num_input_rows > 0 AND process_rate <> 0) AS min_process_rate,
       sum(num_input_rows) FILTER (WHERE num_input_rows > 0)
         / (sum(trigger_execution_ms) FILTER (WHERE num_input_rows > 0) / 1000.0) AS throughput
FROM bp GROUP BY run_id
"""

RESTARTED_BATCHES_SQL = PROGRESS_CTE + r"""
SELECT query_id, batch_id, count(DISTINCT run_id) AS runs, min(event_time) AS first_time,
       max(event_time) AS last_time, min(num_input_rows) AS min_rows, max(num_input_rows) AS max_rows,
       min(num_input_rows) = max(num_input_rows) AS same_rows
FROM bp GROUP BY query_id, batch_id HAVING count(DISTINCT run_id) >= 2
"""

BEST_TRAINING_RUNS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY map50_95 DESC, run_id) AS INTEGER) AS rank, run_id, map50_95, map50,
       final_epoch
FROM (""" + TRAINING_RUN_METRICS_SQL + r""")
ORDER BY map50_95 DESC, run_id LIMIT 10
"""

RETRAIN_GATE_SQL = r"""
SELECT count(*) AS new_messages, CAST(1000 AS BIGINT) AS threshold, count(*) >= 1000 AS should_train,
       10 AS epochs, 8 AS batch_size, 640 AS image_size
FROM frame_log
"""

CAMERA_HEALTH_DAILY_SQL = FRAME_STATES_CTE + r"""
, f AS (
  SELECT t.*, v.validity, CAST(t.event_time AS DATE) AS event_date,
         max(t.event_time) OVER (PARTITION BY t.camera_id ORDER BY t.log_time, t.log_partition, t.log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM timed t JOIN validity v USING (log_partition, log_offset)
  WHERE t.event_time IS NOT NULL
), d AS (SELECT DISTINCT camera_id, event_date, event_time FROM f)
, g AS (SELECT camera_id, event_date,
               max(epoch_us(event_time) - epoch_us(prev)) / 1e6 AS max_gap_s
        FROM (SELECT *, lag(event_time) OVER (PARTITION BY camera_id, event_date ORDER BY event_time) AS prev FROM d)
        GROUP BY camera_id, event_date)
SELECT f.camera_id, f.event_date, count(*) AS frames,
       count(*) FILTER (WHERE validity = 'empty') AS empty_frames,
       count(*) FILTER (WHERE validity = 'error') AS error_frames,
       count(*) FILTER (WHERE f.camera_id IS NOT NULL AND prior_max > event_time) AS late_frames,
       count(DISTINCT image_id) AS distinct_images, any_value(g.max_gap_s) AS max_gap_s
FROM f LEFT JOIN g ON g.camera_id IS NOT DISTINCT FROM f.camera_id AND g.event_date = f.event_date
GROUP BY f.camera_id, f.event_date
"""

BOX_CORNERS_SQL = BOXES_CTE + r"""
SELECT log_partition, log_offset, CAST(obj_no AS INTEGER) AS obj_no, class_id,
       (CAST(xc AS DOUBLE) - CAST(w AS DOUBLE) / 2) * 1280 AS x1,
       (CAST(yc AS DOUBLE) - CAST(h AS DOUBLE) / 2) * 720 AS y1,
       (CAST(xc AS DOUBLE) + CAST(w AS DOUBLE) / 2) * 1280 AS x2,
       (CAST(yc AS DOUBLE) + CAST(h AS DOUBLE) / 2) * 720 AS y2,
       ((CAST(xc AS DOUBLE) + CAST(w AS DOUBLE) / 2) * 1280 - (CAST(xc AS DOUBLE) - CAST(w AS DOUBLE) / 2) * 1280)
       * ((CAST(yc AS DOUBLE) + CAST(h AS DOUBLE) / 2) * 720 - (CAST(yc AS DOUBLE) - CAST(h AS DOUBLE) / 2) * 720)
         AS bbox_area
FROM ok_boxes WHERE class_id IS NOT NULL
"""

BOX_CLASS_NAMES_SQL = BOXES_CTE + r"""
SELECT log_partition, log_offset, CAST(obj_no AS INTEGER) AS obj_no, class_id,
       CASE class_id WHEN 0 THEN 'motorbike' WHEN 1 THEN 'car' WHEN 2 THEN 'bus' WHEN 3 THEN 'container'
            ELSE 'other' END AS live_name,
       CASE class_id WHEN 0 THEN 'motorcycle' WHEN 1 THEN 'car' WHEN 2 THEN 'bus' WHEN 3 THEN 'truck' END
         AS batch_name,
       coalesce(class_id BETWEEN 0 AND 3, false) AS known
FROM ok_boxes
"""

CAMERA_GEOMETRY_LOOKUP_SQL = FRAMES_CTE + r"""
, counts AS (SELECT camera_id, count(*) AS frames FROM timed GROUP BY camera_id),
ids AS (SELECT camera_id FROM cameras UNION SELECT camera_id FROM counts)
SELECT i.camera_id, CASE WHEN g.geometry_id IS NOT NULL THEN c.geometry_id END AS geometry_id,
       CASE WHEN c.camera_id IS NULL THEN 'unregistered' WHEN c.geometry_id IS NULL THEN 'unmapped'
            WHEN g.geometry_id IS NULL THEN 'missing_geometry' ELSE 'mapped' END AS state,
       coalesce(n.frames, 0) AS frames
FROM ids i LEFT JOIN cameras c USING (camera_id) LEFT JOIN counts n USING (camera_id)
LEFT JOIN road_geometry g ON g.geometry_id = c.geometry_id
"""

STORED_BOXES_TO_OBJECTS_SQL = r"""
WITH s AS (
  SELECT camera_id, image_id, boxes,
         boxes IS NULL OR len(boxes) = 0
         OR list_bool_and(list_transform(boxes, lambda b: b IS NOT NULL AND len(b) >= 5
                                         AND list_bool_and(list_transform(b[1:5], lambda x: x IS NOT NULL))))
           AS valid
  FROM frame_store
)
SELECT camera_id, image_id, coalesce(valid, false) AS valid,
       CASE WHEN coalesce(valid, false) THEN CAST(coalesce(len(boxes), 0) AS INTEGER) END AS n_objects,
       CASE WHEN coalesce(valid, false) THEN
         coalesce(list_transform(boxes, lambda b: {'class_id': CAST(trunc(b[1]) AS INTEGER), 'bbox': b[2:5]}), [])
       END AS objects
FROM s
"""

ROAD_SHAPE_CATALOG_SQL = r"""
WITH s AS (
  SELECT geometry_id, unnest(shapes) AS shape, unnest(range(len(shapes))) AS shape_no
  FROM road_geometry WHERE len(shapes) > 0
), p AS (SELECT geometry_id, CAST(shape_no AS INTEGER) AS shape_no, shape.label AS label, shape.points AS pts FROM s)
SELECT geometry_id, shape_no, label, CAST(len(pts) AS INTEGER) AS n_points, len(pts) >= 3 AS batch_usable,
       coalesce(label = 'road', false) AS live_road,
       CASE WHEN len(pts) >= 3 THEN abs(list_sum(list_transform(range(len(pts)),
            lambda i: pts[i + 1][1] * pts[(i + 1) % len(pts) + 1][2]
                      - pts[(i + 1) % len(pts) + 1][1] * pts[i + 1][2])) / 2) ELSE 0.0 END AS area
FROM p
"""

PUBLISH_FRAME_MESSAGES_SQL = r"""
WITH o AS (""" + STORED_BOXES_TO_OBJECTS_SQL + r"""),
r AS (""" + MESSAGE_PARTITION_ROUTING_SQL + r""")
SELECT s.camera_id, s.image_id, r.log_partition, encode(s.camera_id) AS msg_key,
       CASE WHEN octet_length(s.image) > 0 THEN to_base64(s.image) END AS image_b64,
       o.objects
FROM frame_store s JOIN o ON o.camera_id = s.camera_id AND o.image_id = s.image_id
JOIN r ON r.camera_id = s.camera_id
WHERE o.valid
"""

# Live road pixels per registered camera by testing every pixel of the frame
# against every edge of the camera's eligible shapes (winding number or on an edge).
LIVE_PX_CTE = r"""
, sh AS (
  SELECT c.camera_id, s.shape_no, s.sh.points AS pts
  FROM cameras c JOIN (SELECT geometry_id, unnest(shapes) AS sh, unnest(range(len(shapes))) AS shape_no
                       FROM road_geometry WHERE len(shapes) > 0) s ON s.geometry_id = c.geometry_id
  WHERE len(s.sh.points) >= 3 AND (s.sh.label = 'road' OR s.sh.label = c.camera_id)
), edge AS (
  SELECT camera_id, shape_no,
         trunc(pts[i][1]) AS x0, trunc(pts[i][2]) AS y0,
         trunc(pts[i % len(pts) + 1][1]) AS x1, trunc(pts[i % len(pts) + 1][2]) AS y1
  FROM sh, LATERAL (SELECT unnest(range(1, len(pts) + 1)) AS i)
), lattice AS (SELECT x, y FROM range(0, 1280) t1(x), range(0, 720) t2(y)),
hits AS (
  SELECT e.camera_id, e.shape_no, p.x, p.y,
         sum(CASE WHEN e.y0 <= p.y AND e.y1 > p.y
                       AND (e.x1 - e.x0) * (p.y - e.y0) - (p.x - e.x0) * (e.y1 - e.y0) > 0 THEN 1
                  WHEN e.y0 > p.y AND e.y1 <= p.y
                       AND (e.x1 - e.x0) * (p.y - e.y0) - (p.x - e.x0) * (e.y1 - e.y0) < 0 THEN -1
                  ELSE 0 END) AS wind,
         bool_or((e.x1 - e.x0) * (p.y - e.y0) - (p.x - e.x0) * (e.y1 - e.y0) = 0
                 AND p.x BETWEEN least(e.x0, e.x1) AND greatest(e.x0, e.x1)) AS on_edge
  FROM edge e JOIN lattice p ON p.y BETWEEN least(e.y0, e.y1) AND greatest(e.y0, e.y1)
  GROUP BY ALL
), covered AS (SELECT camera_id, count(DISTINCT (x, y)) AS px FROM hits WHERE wind <> 0 OR on_edge GROUP BY camera_id),
live_px AS (
  SELECT c.camera_id,
         CASE WHEN e.camera_id IS NULL THEN 921600 ELSE coalesce(v.px, 0) END AS road_px,
         e.camera_id IS NULL AS defaulted
  FROM cameras c LEFT JOIN (SELECT DISTINCT camera_id FROM sh) e USING (camera_id)
  LEFT JOIN covered v USING (camera_id)
)
"""

ROAD_PIXEL_AREA_SQL = "WITH frame AS (SELECT 1280 AS width, 720 AS height)" + LIVE_PX_CTE + r"""
SELECT camera_id, CAST(road_px AS BIGINT) AS road_px, defaulted FROM live_px
"""

# Occupancy per frame: usable box pixel areas over the camera's road pixels.
OCCUPANCY_CTE = BOXES_CTE + LIVE_PX_CTE + r"""
, areas AS (
  SELECT log_partition, log_offset,
         sum(CAST(trunc(CAST(w AS DOUBLE) * 1280) AS BIGINT) * CAST(trunc(CAST(h AS DOUBLE) * 720) AS BIGINT)) AS px
  FROM ok_boxes GROUP BY log_partition, log_offset
), per_frame AS (
  SELECT log_partition, log_offset,
         bool_or(box_state IN ('null_object', 'bad_box')) AS broken,
         bool_or(box_state = 'null_object') AS has_null,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 0) AS c0,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 1) AS c1,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 2) AS c2,
         count(*) FILTER (WHERE box_state = 'ok' AND class_id = 3) AS c3
  FROM boxes GROUP BY log_partition, log_offset
), occ AS (
  SELECT t.log_partition, t.log_offset, t.log_time, t.camera_id, t.raw_time, t.event_time,
         CASE WHEN coalesce(len(t.objs), 0) = 0 THEN 'empty' WHEN p.broken THEN 'error' ELSE 'ok' END AS validity,
         p.has_null, p.c0, p.c1, p.c2, p.c3,
         CAST(coalesce(l.road_px, 921600) AS BIGINT) AS road_px,
         CAST(coalesce(a.px, 0) AS BIGINT) AS box_all
  FROM timed t LEFT JOIN per_frame p USING (log_partition, log_offset)
  LEFT JOIN areas a USING (log_partition, log_offset)
  LEFT JOIN live_px l ON l.camera_id = t.camera_id
), status AS (
  SELECT *,
         CASE WHEN validity = 'error' THEN NULL ELSE box_all END AS box_px,
         CASE WHEN validity = 'error' THEN 0.0 ELSE box_all / road_px END AS density_raw,
         CASE WHEN validity = 'error' THEN 0.0
              ELSE sign(box_all) * ((2 * abs(box_all) * 10000 + road_px) // (2 * road_px)) / 10000.0 END AS density,
         CASE WHEN validity = 'error' THEN 'ERROR'
              WHEN box_all / road_px > 0.5 THEN 'JAMMED'
              WHEN box_all / road_px > 0.25 THEN 'CROWDED' ELSE 'NORMAL' END AS traffic_status
  FROM occ
)
"""

FRAME_OCCUPANCY_SQL = OCCUPANCY_CTE + r"""
SELECT log_partition, log_offset, camera_id, road_px, box_px, density_raw, density FROM status
"""

ALERT_TEXT = r"""
       CASE traffic_status WHEN 'JAMMED' THEN 'Jammed!' WHEN 'CROWDED' THEN 'Crowded!'
            WHEN 'ERROR' THEN 'Invalid frame: ' || CASE WHEN has_null THEN 'null_object' ELSE 'bad_box' END END
         AS alert_message"""

FRAME_TRAFFIC_STATUS_SQL = OCCUPANCY_CTE + r"""
SELECT log_partition, log_offset, camera_id, traffic_status,""" + ALERT_TEXT + r"""
FROM status
"""

HOURLY_STATUS_PROFILE_SQL = OCCUPANCY_CTE + r"""
SELECT camera_id, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
       count(*) AS frames, count(*) FILTER (WHERE traffic_status = 'NORMAL') AS normal,
       count(*) FILTER (WHERE traffic_status = 'CROWDED') AS crowded,
       count(*) FILTER (WHERE traffic_status = 'JAMMED') AS jammed,
       count(*) FILTER (WHERE traffic_status = 'ERROR') AS errors,
       avg(CAST(CAST(density AS FLOAT) AS DOUBLE)) FILTER (WHERE traffic_status <> 'ERROR') AS avg_density,
       max(CAST(CAST(density AS FLOAT) AS DOUBLE)) FILTER (WHERE traffic_status <> 'ERROR') AS max_density
FROM status WHERE event_time IS NOT NULL
GROUP BY ALL
"""

REALTIME_MONITOR_BATCH_SQL = LINKS_CTE + LIVE_PX_CTE + r"""
, areas AS (
  SELECT log_partition, log_offset,
         sum(CAST(trunc(CAST(w AS DOUBLE) * 1280) AS BIGINT) * CAST(trunc(CAST(h AS DOUBLE) * 720) AS BIGINT)) AS px
  FROM ok_boxes GROUP BY log_partition, log_offset
), mon AS (
  SELECT t.log_partition, t.log_offset, t.camera_id, t.raw_time, v.validity, v.has_null,
         v.c0, v.c1, v.c2, v.c3,
         CAST(coalesce(l.road_px, 921600) AS BIGINT) AS road_px, CAST(coalesce(a.px, 0) AS BIGINT) AS box_all
  FROM timed t JOIN validity v USING (log_partition, log_offset)
  LEFT JOIN areas a USING (log_partition, log_offset)
  LEFT JOIN live_px l ON l.camera_id = t.camera_id
), st AS (
  SELECT *,
         CASE WHEN validity = 'error' THEN 0.0
              ELSE sign(box_all) * ((2 * abs(box_all) * 10000 + road_px) // (2 * road_px)) / 10000.0 END AS density,
         CASE WHEN validity = 'error' THEN 'ERROR'
              WHEN box_all / road_px > 0.5 THEN 'JAMMED'
              WHEN box_all / road_px > 0.25 THEN 'CROWDED' ELSE 'NORMAL' END AS traffic_status
  FROM mon
), sp AS (
  SELECT log_partition, log_offset,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 0) AS s0,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 1) AS s1,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 2) AS s2,
         avg(speed_kmh) FILTER (WHERE matched AND class_id = 3) AS s3
  FROM speeds GROUP BY log_partition, log_offset
)
SELECT st.log_partition, st.log_offset, st.camera_id, st.raw_time AS timestamp, st.traffic_status,
       CAST(st.density AS FLOAT) AS density,""" + ALERT_TEXT + r""",
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c0, 0) AS INTEGER) END AS count_motorbike,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c1, 0) AS INTEGER) END AS count_car,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c2, 0) AS INTEGER) END AS count_bus,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(c3, 0) AS INTEGER) END AS count_container,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(round(sp.s0, 2), 0.0) AS FLOAT) END AS speed_motorbike,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(round(sp.s1, 2), 0.0) AS FLOAT) END AS speed_car,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(round(sp.s2, 2), 0.0) AS FLOAT) END AS speed_bus,
       CASE WHEN validity <> 'error' THEN CAST(coalesce(round(sp.s3, 2), 0.0) AS FLOAT) END AS speed_container
FROM st LEFT JOIN sp USING (log_partition, log_offset)
"""

CONGESTION_EPISODES_SQL = OCCUPANCY_CTE + r"""
, ordered AS (
  SELECT *, traffic_status IN ('CROWDED', 'JAMMED') AS hot,
         lag(traffic_status IN ('CROWDED', 'JAMMED')) OVER w AS prev_hot
  FROM status WHERE event_time IS NOT NULL AND traffic_status <> 'ERROR'
  WINDOW w AS (PARTITION BY camera_id ORDER BY event_time, log_time, log_partition, log_offset)
), runs AS (
  SELECT *, sum(CASE WHEN hot AND NOT coalesce(prev_hot, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY camera_id ORDER BY event_time, log_time, log_partition, log_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM ordered
)
SELECT camera_id,
       arg_min(log_partition, (event_time, log_time, log_partition, log_offset)) AS start_partition,
       arg_min(log_offset, (event_time, log_time, log_partition, log_offset)) AS start_offset,
       min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS frames,
       count(*) FILTER (WHERE traffic_status = 'JAMMED') AS jammed_frames,
       max(CAST(CAST(density AS FLOAT) AS DOUBLE)) AS max_density
FROM runs WHERE hot GROUP BY camera_id, episode
"""

PARSE_FRAME_LOG_STREAM_SQL = PARSE_FRAME_LOG_SQL

CONGESTION_ALERTS_STREAM_SQL = OCCUPANCY_CTE + r"""
SELECT log_partition, log_offset, camera_id, raw_time AS timestamp, traffic_status,""" + ALERT_TEXT + r""",
       CAST(density AS FLOAT) AS density
FROM status WHERE traffic_status IN ('CROWDED', 'JAMMED')
"""

# Each frame falls in the two one-minute windows, starting every 30 s, that contain it.
STREAM_WINDOW_COUNTS_SQL = OCCUPANCY_CTE + r"""
, timed_status AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 30000000) AS BIGINT) * 30000000 AS slot FROM status
  WHERE event_time IS NOT NULL
), win AS (
  SELECT *, make_timestamp(slot - k * 30000000) AS window_start FROM timed_status, range(0, 2) r(k)
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, camera_id, count(*) AS frames,
       coalesce(sum(c0) FILTER (WHERE traffic_status <> 'ERROR'), 0) AS count_motorbike,
       coalesce(sum(c1) FILTER (WHERE traffic_status <> 'ERROR'), 0) AS count_car,
       coalesce(sum(c2) FILTER (WHERE traffic_status <> 'ERROR'), 0) AS count_bus,
       coalesce(sum(c3) FILTER (WHERE traffic_status <> 'ERROR'), 0) AS count_container,
       avg(CAST(density AS DOUBLE)) FILTER (WHERE traffic_status <> 'ERROR') AS avg_density,
       count(*) FILTER (WHERE traffic_status = 'JAMMED') AS jammed
FROM win GROUP BY window_start, camera_id
"""

# A calibration is usable with 4 distinct points and no three collinear, in pixels or on the ground.
CALIBRATION_CHECK_SQL = r"""
WITH c AS (
  SELECT calib_id, count(*) AS n, count(DISTINCT point_no) AS d,
         list({'px': pixel_u, 'py': pixel_v, 'gx': ground_x_m, 'gy': ground_y_m} ORDER BY point_no) AS pts
  FROM ground_calibration GROUP BY calib_id
), t AS (
  SELECT *,
    list_bool_or(list_transform([[1, 2, 3], [1, 2, 4], [1, 3, 4], [2, 3, 4]], lambda k:
      abs((pts[k[2]].px - pts[k[1]].px) * (pts[k[3]].py - pts[k[1]].py)
          - (pts[k[2]].py - pts[k[1]].py) * (pts[k[3]].px - pts[k[1]].px))
      <= 1e-9 * power(greatest(1.0, abs(pts[k[2]].px - pts[k[1]].px) + abs(pts[k[2]].py - pts[k[1]].py),
                                    abs(pts[k[3]].px - pts[k[1]].px) + abs(pts[k[3]].py - pts[k[1]].py)), 2)))
      AS pixel_line,
    list_bool_or(list_transform([[1, 2, 3], [1, 2, 4], [1, 3, 4], [2, 3, 4]], lambda k:
      abs((pts[k[2]].gx - pts[k[1]].gx) * (pts[k[3]].gy - pts[k[1]].gy)
          - (pts[k[2]].gy - pts[k[1]].gy) * (pts[k[3]].gx - pts[k[1]].gx))
      <= 1e-9 * power(greatest(1.0, abs(pts[k[2]].gx - pts[k[1]].gx) + abs(pts[k[2]].gy - pts[k[1]].gy),
                                    abs(pts[k[3]].gx - pts[k[1]].gx) + abs(pts[k[3]].gy - pts[k[1]].gy)), 2)))
      AS ground_line
  FROM c
)
SELECT calib_id, CAST(n AS INTEGER) AS n_points,
       CASE WHEN n = 4 AND d = 4 THEN NOT (pixel_line OR ground_line) ELSE false END AS usable
FROM t
"""

DETECTOR_LABEL_TEXT_SQL = BOXES_CTE + r"""
, kept AS (
  SELECT camera_id, image_id,
         arg_min(log_partition, (log_time, log_partition, log_offset)) AS kp,
         arg_min(log_offset, (log_time, log_partition, log_offset)) AS ko
  FROM timed WHERE camera_id IS NOT NULL AND image_id IS NOT NULL GROUP BY camera_id, image_id
), flags AS (
  SELECT log_partition, log_offset,
         bool_or(box_state <> 'null_object' AND json_type(e, '$.class_id') = 'NULL') AS null_class,
         list(printf('%d %.6f %.6f %.6f %.6f', coalesce(class_id, 0),
                     least(greatest(CAST(xc AS DOUBLE), 0.0), 1.0), least(greatest(CAST(yc AS DOUBLE), 0.0), 1.0),
                     least(greatest(CAST(w AS DOUBLE), 0.0), 1.0), least(greatest(CAST(h AS DOUBLE), 0.0), 1.0))
              ORDER BY obj_no) FILTER (WHERE box_state = 'ok') AS lines
  FROM (SELECT b.*, o.xc, o.yc, o.w, o.h FROM boxes b LEFT JOIN ok_boxes o USING (log_partition, log_offset, obj_no))
  GROUP BY log_partition, log_offset
)
SELECT k.camera_id, k.image_id, NOT coalesce(f.null_class, false) AS ok,
       CASE WHEN NOT coalesce(f.null_class, false) THEN coalesce(f.lines, []) END AS lines
FROM kept k LEFT JOIN flags f ON f.log_partition = k.kp AND f.log_offset = k.ko
"""

DELIVERY_AUDIT_SQL = FRAMES_CTE + r"""
, sent AS (
  SELECT camera_id, image_id, count(*) AS n, count(*) FILTER (send_s IS NULL) AS failed, min(sent_at) AS t
  FROM send_log GROUP BY ALL
), arrived AS (
  SELECT camera_id, image_id, count(*) AS n, min(log_time) AS t FROM timed WHERE image_id IS NOT NULL GROUP BY ALL
), cams AS (SELECT camera_id FROM sent UNION SELECT camera_id FROM arrived),
hit AS (
  SELECT s.camera_id, s.n AS sends, a.n AS arrivals, (epoch_us(a.t) - epoch_us(s.t)) / 1e6 AS delay
  FROM sent s JOIN arrived a USING (camera_id, image_id)
), totals AS (
SELECT camera_id,
       coalesce((SELECT sum(n) FROM sent s WHERE s.camera_id = c.camera_id), 0)::BIGINT AS sends,
       coalesce((SELECT sum(failed) FROM sent s WHERE s.camera_id = c.camera_id), 0)::BIGINT AS failed_sends,
       coalesce((SELECT sum(n) FROM arrived a WHERE a.camera_id = c.camera_id), 0)::BIGINT AS arrivals,
       (SELECT count(*) FROM sent s WHERE s.camera_id = c.camera_id) AS sent,
       (SELECT count(*) FROM hit h WHERE h.camera_id = c.camera_id) AS delivered,
       (SELECT count(*) FROM arrived a WHERE a.camera_id = c.camera_id) AS seen,
       coalesce((SELECT sum(greatest(arrivals - sends, 0)) FROM hit h WHERE h.camera_id = c.camera_id), 0)::BIGINT AS repeats,
       (SELECT avg(delay) FROM hit h WHERE h.camera_id = c.camera_id) AS mean_delay_s,
       (SELECT max(delay) FROM hit h WHERE h.camera_id = c.camera_id) AS max_delay_s
FROM cams c
)
SELECT camera_id, sends, failed_sends, arrivals, sent, delivered, sent - delivered AS lost, seen - delivered AS unsent,
       repeats, mean_delay_s, max_delay_s
FROM totals
"""

# Walks from check to check; ``since`` is the last check that requested training.
RETRAINING_SCHEDULE_SQL = r"""
WITH RECURSIVE log AS (
  SELECT log_partition, log_offset, log_time::TIMESTAMP AS t FROM frame_log
), checks AS (
  SELECT unnest(generate_series(date_trunc('day', min(t)) + INTERVAL 1 DAY, date_trunc('day', max(t)) + INTERVAL 1 DAY,
                                INTERVAL 1 DAY)) AS check_time FROM log
), walk AS (
  SELECT min(check_time) AS check_time, TIMESTAMP '0001-01-01' AS since,
         (SELECT count(*) FROM log WHERE t < (SELECT min(check_time) FROM checks)) AS n
  FROM checks HAVING count(*) > 0
  UNION ALL
  SELECT w.check_time + INTERVAL 1 DAY, CASE WHEN n >= 1000 THEN w.check_time ELSE since END,
         (SELECT count(*) FROM log WHERE t < w.check_time + INTERVAL 1 DAY
          AND t >= CASE WHEN w.n >= 1000 THEN w.check_time ELSE w.since END)
  FROM walk w WHERE w.check_time < (SELECT max(check_time) FROM checks)
)
SELECT check_time, n AS new_messages, n >= 1000 AS requested,
       CASE WHEN n >= 1000 THEN (
         SELECT list({'log_partition': log_partition, 'log_offset': o} ORDER BY log_partition)
         FROM (SELECT log_partition, max(log_offset) AS o FROM log WHERE t < check_time GROUP BY ALL)) END AS offsets
FROM walk
"""
