SELECT client_id, trim(client_name, ' ') AS client_name, industry, contract_type, billing_terms, account_manager_id,
       array_to_string(list_transform(
           regexp_extract_all(trim(client_status, ' '), '(\pL+|[^\pL]+)'),
           lambda r: upper(r[1]) || lower(r[2:])), '') AS client_status,
       onboard_date, client_region, client_tier, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY change_seq DESC, updated_at DESC) AS rn
  FROM raw_clients
) WHERE rn = 1 AND change_op <> 'D'
