-- Desk months claimed by two or more export files.
WITH named AS (
  SELECT file_id, file_name, regexp_extract(file_name, '^(.*)/', 1) AS desk, regexp_replace(file_name, '^.*/', '') AS name
  FROM export_files
),
tagged AS (
  SELECT *,
    regexp_matches(name, '\b(20\d\d)[-_](0[1-9]|1[0-2])\b') AS r1,
    regexp_matches(name, '\b(0[1-9]|1[0-2])[-_](20\d\d)\b') AS r2,
    CASE WHEN regexp_matches(name, '\b(202\d|2030)\b')
         THEN CAST(regexp_extract(name, '\b(202\d|2030)\b', 1) AS INT) ELSE 2026 END AS y34,
    CASE WHEN regexp_matches(lower(name), '\bjan') THEN 1 WHEN regexp_matches(lower(name), '\bfev') THEN 2
         WHEN regexp_matches(lower(name), '\bmar') THEN 3 WHEN regexp_matches(lower(name), '\babr') THEN 4
         WHEN regexp_matches(lower(name), '\bmai') THEN 5 WHEN regexp_matches(lower(name), '\bjun') THEN 6
         WHEN regexp_matches(lower(name), '\bjul') THEN 7 WHEN regexp_matches(lower(name), '\bago') THEN 8
         WHEN regexp_matches(lower(name), '\bset') THEN 9 WHEN regexp_matches(lower(name), '\bout') THEN 10
         WHEN regexp_matches(lower(name), '\bnov') THEN 11 WHEN regexp_matches(lower(name), '\bdez') THEN 12 END AS m3,
    regexp_matches(name, '\b(0?[1-9]|1[0-2])\b') AS r4
  FROM named
),
detected AS (
  SELECT file_id, desk,
    CASE WHEN r1 THEN 1 WHEN r2 THEN 2 WHEN m3 IS NOT NULL THEN 3 WHEN r4 THEN 4 ELSE 5 END AS rule,
    make_date(
      CASE WHEN r1 THEN CAST(regexp_extract(name, '\b(20\d\d)[-_](0[1-9]|1[0-2])\b', 1) AS INT)
           WHEN r2 THEN CAST(regexp_extract(name, '\b(0[1-9]|1[0-2])[-_](20\d\d)\b', 2) AS INT)
           WHEN m3 IS NOT NULL OR r4 THEN y34 ELSE 2026 END,
      CASE WHEN r1 THEN CAST(regexp_extract(name, '\b(20\d\d)[-_](0[1-9]|1[0-2])\b', 2) AS INT)
           WHEN r2 THEN CAST(regexp_extract(name, '\b(0[1-9]|1[0-2])[-_](20\d\d)\b', 1) AS INT)
           WHEN m3 IS NOT NULL THEN m3
           WHEN r4 THEN CAST(regexp_extract(name, '\b(0?[1-9]|1[0-2])\b', 1) AS INT) ELSE 1 END,
      1) AS detected_period
  FROM tagged
),
tagging AS (
  SELECT d.file_id, d.desk, d.detected_period, CAST(d.rule AS INT) AS rule, o.file_id IS NOT NULL AS override,
         coalesce(make_date(o.period_year, o.period_month, 1), d.detected_period) AS period
  FROM detected d LEFT JOIN period_overrides o USING (file_id)
)
SELECT desk, period, CAST(count(*) AS BIGINT) AS files, list_sort(list(file_id)) AS file_ids
FROM tagging GROUP BY desk, period HAVING count(*) > 1
