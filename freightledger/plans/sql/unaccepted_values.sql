-- Values outside the accepted lists.
SELECT 'curated.line_type' AS target, line_type AS value, count(*) AS occurrences
FROM curated WHERE line_type IS NOT NULL AND line_type NOT IN ('shipment_line', 'non_shipment_line')
GROUP BY 1, 2
UNION ALL
SELECT 'load_event.status', status, count(*)
FROM load_event WHERE status IS NOT NULL AND status NOT IN ('STARTED', 'SUCCESS', 'FAILED')
GROUP BY 1, 2
