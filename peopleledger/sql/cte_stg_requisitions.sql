SELECT position_id, requisition_id,
       array_to_string(list_transform(regexp_extract_all(trim(department, ' '), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS department,
       array_to_string(list_transform(regexp_extract_all(trim(status, ' '), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS status,
       open_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY updated_at DESC) AS rn FROM raw_requisitions
) WHERE rn = 1
