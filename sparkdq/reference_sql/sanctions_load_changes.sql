-- Entries of each sanctions load against the load before it, per list.
WITH loads AS (
  SELECT load_date, LAG(load_date) OVER (ORDER BY load_date) AS previous_load_date
  FROM (SELECT DISTINCT load_date FROM sanctions_list WHERE load_date IS NOT NULL)
),
lists AS (
  SELECT DISTINCT l.load_date, l.previous_load_date, s.list_source
  FROM loads l JOIN sanctions_list s ON s.load_date IN (l.load_date, l.previous_load_date)
),
seen AS (
  SELECT l.load_date, l.list_source, s.entry_id,
    BOOL_OR(s.load_date = l.load_date) AS is_new, BOOL_OR(s.load_date = l.previous_load_date) AS is_old,
    LIST(DISTINCT {'n': s.entity_name, 'c': s.country} ORDER BY {'n': s.entity_name, 'c': s.country})
      FILTER (WHERE s.load_date = l.load_date) AS new_fields,
    LIST(DISTINCT {'n': s.entity_name, 'c': s.country} ORDER BY {'n': s.entity_name, 'c': s.country})
      FILTER (WHERE s.load_date = l.previous_load_date) AS old_fields
  FROM lists l JOIN sanctions_list s
    ON s.list_source = l.list_source AND s.load_date IN (l.load_date, l.previous_load_date)
  GROUP BY ALL
)
SELECT l.load_date, l.list_source, l.previous_load_date,
  COUNT(*) FILTER (WHERE is_new) AS entry_cnt,
  COUNT(*) FILTER (WHERE is_new AND is_old IS NOT TRUE) AS added_cnt,
  COUNT(*) FILTER (WHERE is_old AND NOT is_new) AS removed_cnt,
  COUNT(*) FILTER (WHERE is_new AND is_old AND new_fields IS DISTINCT FROM old_fields) AS changed_cnt
FROM lists l JOIN seen s ON s.load_date = l.load_date AND s.list_source = l.list_source
GROUP BY ALL
