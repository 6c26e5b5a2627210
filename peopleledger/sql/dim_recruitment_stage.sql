SELECT s.stage_name, s.stage_order, CAST(count(e.stage_name) AS BIGINT) AS event_rows
FROM (VALUES ('Applied', 1), ('Screened', 2), ('Interview', 3), ('Offer', 4), ('Hired', 5)) AS s(stage_name, stage_order)
LEFT JOIN stage_events e ON lower(trim(e.stage_name, ' ')) = lower(s.stage_name)
GROUP BY s.stage_name, s.stage_order
