-- Next level of second-period cohort demographics rows.
SELECT d.entity_id, d.level,
       coalesce(m.next_level, CASE d.level WHEN 'K' THEN '1' WHEN '1' THEN '2' WHEN '2' THEN '3' WHEN '3' THEN '4'
         WHEN '4' THEN '5' WHEN '5' THEN '6' WHEN '6' THEN '7' WHEN '7' THEN '8' WHEN '8' THEN '9' WHEN '9' THEN '10'
         WHEN '10' THEN '11' WHEN '11' THEN '12' WHEN '12' THEN 'G' END) AS next_level
FROM demographics d LEFT JOIN movements m ON m.entity_id = d.entity_id
WHERE d.day = DATE '2023-06-06' AND d.entity_id IN (SELECT entity_id FROM daily_status WHERE day = DATE '2023-06-06')
