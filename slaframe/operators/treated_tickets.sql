-- Treated tickets in DuckDB SQL over the raw tables, used to check the Spark job.
-- One row per record of an accepted file, superseded files flagged.
WITH
alias_rows AS (
  SELECT role, priority, any_value(alias) AS alias, bool_or(required) AS required
  FROM header_aliases GROUP BY role, priority
),
alias_keys AS (
  SELECT role, priority, required,
         trim(regexp_replace(lower(strip_accents(coalesce(alias, ''))), '[^a-z0-9]+', ' ', 'g')) AS k
  FROM alias_rows
),
header_cells AS (
  SELECT file_id, pos, trim(regexp_replace(lower(strip_accents(coalesce(h, ''))), '[^a-z0-9]+', ' ', 'g')) AS hk
  FROM (SELECT file_id, unnest(header) AS h, generate_subscripts(header, 1) AS pos
        FROM export_files WHERE header IS NOT NULL)
),
exact AS (
  SELECT a.role, c.file_id, arg_min(c.pos, a.priority * 100000 + c.pos) AS pos
  FROM alias_keys a JOIN header_cells c ON c.hk = a.k GROUP BY a.role, c.file_id
),
loose AS (
  SELECT a.role, c.file_id, arg_min(c.pos, a.priority * 100000 + c.pos) AS pos
  FROM alias_keys a JOIN header_cells c ON contains(c.hk, a.k) GROUP BY a.role, c.file_id
),
binding AS (
  SELECT coalesce(e.role, l.role) AS role, coalesce(e.file_id, l.file_id) AS file_id,
         coalesce(e.pos, l.pos) AS pos
  FROM exact e FULL OUTER JOIN loose l ON e.role = l.role AND e.file_id = l.file_id
),
wide AS (
  SELECT f.file_id,
    max(CASE WHEN b.role = 'company' THEN b.pos END) AS p_company,
    max(CASE WHEN b.role = 'requester' THEN b.pos END) AS p_requester,
    max(CASE WHEN b.role = 'opened_at' THEN b.pos END) AS p_opened,
    max(CASE WHEN b.role = 'closed_at' THEN b.pos END) AS p_closed,
    max(CASE WHEN b.role = 'due_at' THEN b.pos END) AS p_due,
    max(CASE WHEN b.role = 'ticket_type' THEN b.pos END) AS p_type,
    max(CASE WHEN b.role = 'item' THEN b.pos END) AS p_item,
    max(CASE WHEN b.role = 'qualification' THEN b.pos END) AS p_qual,
    max(CASE WHEN b.role = 'category' THEN b.pos END) AS p_cat,
    max(CASE WHEN b.role = 'ticket_id' THEN b.pos END) AS p_ticket,
    max(CASE WHEN b.role = 'closed_by' THEN b.pos END) AS p_closed_by,
    max(CASE WHEN b.role = 'assignee' THEN b.pos END) AS p_assignee
  FROM export_files f LEFT JOIN binding b ON b.file_id = f.file_id GROUP BY f.file_id
),
required_missing AS (
  SELECT f.file_id, count(*) FILTER (WHERE b.pos IS NULL) AS n_missing
  FROM export_files f
  CROSS JOIN (SELECT DISTINCT role FROM alias_rows WHERE required) r
  LEFT JOIN binding b ON b.file_id = f.file_id AND b.role = r.role
  GROUP BY f.file_id
),
named AS (
  SELECT file_id, file_name, uploaded_at, lower(file_format) AS fmt, header,
         regexp_extract(file_name, '^(.*)/', 1) AS desk,
         regexp_replace(file_name, '^.*/', '') AS name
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
periods AS (
  SELECT t.*,
    make_date(
      CASE WHEN r1 THEN CAST(regexp_extract(name, '\b(20\d\d)[-_](0[1-9]|1[0-2])\b', 1) AS INT)
           WHEN r2 THEN CAST(regexp_extract(name, '\b(0[1-9]|1[0-2])[-_](20\d\d)\b', 2) AS INT)
           WHEN m3 IS NOT NULL OR r4 THEN y34 ELSE 2026 END,
      CASE WHEN r1 THEN CAST(regexp_extract(name, '\b(20\d\d)[-_](0[1-9]|1[0-2])\b', 2) AS INT)
           WHEN r2 THEN CAST(regexp_extract(name, '\b(0[1-9]|1[0-2])[-_](20\d\d)\b', 1) AS INT)
           WHEN m3 IS NOT NULL THEN m3
           WHEN r4 THEN CAST(regexp_extract(name, '\b(0?[1-9]|1[0-2])\b', 1) AS INT) ELSE 1 END,
      1) AS detected_period
  FROM tagged t
),
catalog AS (
  SELECT p.file_id, p.desk, p.uploaded_at, p.fmt IN ('xlsx', 'xlsm') AS is_workbook,
         coalesce(make_date(o.period_year, o.period_month, 1), p.detected_period) AS period,
         p.fmt IN ('csv', 'xlsx', 'xlsm') AND p.header IS NOT NULL AND coalesce(m.n_missing, 0) = 0 AS accepted,
         w.*
  FROM periods p
  JOIN wide w USING (file_id)
  LEFT JOIN required_missing m USING (file_id)
  LEFT JOIN period_overrides o USING (file_id)
),
layout AS (
  SELECT c.*,
    row_number() OVER (PARTITION BY desk, period ORDER BY uploaded_at DESC, file_id DESC) > 1 AS superseded
  FROM catalog c WHERE accepted
),
cells AS (
  SELECT r.file_id, r.line_no, l.desk, l.period, l.superseded, l.is_workbook,
         l.p_requester IS NOT NULL AS has_requester,
         l.p_closed_by IS NULL AND l.p_assignee IS NOT NULL AS agent_is_approximate,
         l.p_type IS NOT NULL AND l.p_item IS NOT NULL AS has_type_item,
         nullif(nullif(r.cells[l.p_company], ''), 'NA') AS c_company,
         nullif(nullif(r.cells[l.p_requester], ''), 'NA') AS c_requester,
         nullif(nullif(r.cells[l.p_opened], ''), 'NA') AS c_opened,
         nullif(nullif(r.cells[l.p_closed], ''), 'NA') AS c_closed,
         nullif(nullif(r.cells[l.p_due], ''), 'NA') AS c_due,
         nullif(nullif(r.cells[l.p_ticket], ''), 'NA') AS c_ticket,
         nullif(nullif(r.cells[coalesce(l.p_type, l.p_cat, l.p_qual)], ''), 'NA') AS c_main,
         nullif(nullif(r.cells[l.p_type], ''), 'NA') AS c_type,
         nullif(nullif(r.cells[l.p_item], ''), 'NA') AS c_item,
         nullif(nullif(r.cells[coalesce(l.p_qual, l.p_cat)], ''), 'NA') AS c_alt,
         nullif(nullif(r.cells[coalesce(l.p_closed_by, l.p_assignee)], ''), 'NA') AS c_agent
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM export_rows) r JOIN layout l USING (file_id)
),
cleaned AS (
  SELECT *,
    coalesce(nullif(regexp_replace(regexp_replace(c_company, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Não informado') AS company,
    CASE WHEN has_requester
         THEN coalesce(nullif(regexp_replace(regexp_replace(c_requester, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Não informado')
         ELSE '' END AS requester,
    nullif(nullif(regexp_replace(c_opened, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'NA') AS t_opened,
    nullif(nullif(regexp_replace(c_closed, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'NA') AS t_closed,
    nullif(nullif(regexp_replace(c_due, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'NA') AS t_due
  FROM cells
),
keyed AS (
  SELECT *,
    trim(regexp_replace(lower(strip_accents(company)), '[^a-z0-9]+', ' ', 'g')) AS company_key,
    trim(regexp_replace(lower(strip_accents(requester)), '[^a-z0-9]+', ' ', 'g')) AS requester_key
  FROM cleaned
),
rules AS (
  SELECT priority, canonical_name,
    CASE WHEN company_contains IS NULL THEN NULL
         ELSE trim(regexp_replace(lower(strip_accents(company_contains)), '[^a-z0-9]+', ' ', 'g')) END AS ck,
    trim(regexp_replace(lower(strip_accents(requester_contains)), '[^a-z0-9]+', ' ', 'g')) AS rk
  FROM customer_rules
),
stamped AS (
  SELECT k.*,
    coalesce((SELECT arg_min(r.canonical_name, r.priority) FROM rules r
              WHERE contains(k.requester_key, r.rk) AND (r.ck IS NULL OR contains(k.company_key, r.ck))),
             k.company) AS customer,
    coalesce(try_strptime(t_opened, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']),
             CASE WHEN is_workbook AND regexp_full_match(t_opened, '\d+(\.\d+)?')
                  THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(round(CAST(t_opened AS DOUBLE) * 86400)) END) AS opened_at,
    coalesce(try_strptime(t_closed, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']),
             CASE WHEN is_workbook AND regexp_full_match(t_closed, '\d+(\.\d+)?')
                  THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(round(CAST(t_closed AS DOUBLE) * 86400)) END) AS closed_at,
    coalesce(try_strptime(t_due, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']),
             CASE WHEN is_workbook AND regexp_full_match(t_due, '\d+(\.\d+)?')
                  THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(round(CAST(t_due AS DOUBLE) * 86400)) END) AS due_at
  FROM keyed k
),
treated AS (
  SELECT file_id, line_no, desk, period, regexp_replace(c_ticket, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ticket_id, customer,
    coalesce(nullif(regexp_replace(c_main, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Não informado') AS main_category,
    CASE WHEN has_type_item
         THEN coalesce(regexp_replace(c_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Não informado') || ' - ' || coalesce(regexp_replace(c_item, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Não informado')
         ELSE coalesce(nullif(regexp_replace(c_alt, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Não informado') END AS request,
    coalesce(nullif(regexp_replace(c_agent, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Não informado') AS agent,
    agent_is_approximate, opened_at, closed_at, due_at,
    date_diff('second', opened_at, closed_at) / 3600.0 AS handling_hours,
    CASE WHEN closed_at IS NULL THEN 'open' WHEN due_at IS NULL THEN 'unknown'
         WHEN closed_at <= due_at THEN 'within' ELSE 'over' END AS sla_status,
    CASE WHEN closed_at IS NULL THEN 'open' WHEN opened_at IS NULL THEN 'unknown'
         WHEN date_diff('second', opened_at, closed_at) <= 72 * 3600 THEN 'within' ELSE 'over' END AS status_72h,
    CASE WHEN closed_at IS NULL THEN 'open' WHEN opened_at IS NULL THEN 'unknown'
         WHEN date_diff('second', opened_at, closed_at) <= 3600 THEN 'within' ELSE 'over' END AS fcr_status,
    superseded
  FROM stamped
)
SELECT * FROM treated
