SELECT a.run_id, source_id, layer, a.status, a.start_time, a.end_time, count(*) AS overlap_count
FROM runs a JOIN runs b USING (source_id, layer)
WHERE a.run_id != b.run_id AND a.end_time > a.start_time AND b.end_time > b.start_time
  AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
