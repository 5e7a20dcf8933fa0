-- First address in code-point order per first-period cohort entity.
SELECT entity_id, min(address) AS address FROM contacts
WHERE entity_id IN (SELECT entity_id FROM daily_status WHERE day = DATE '2022-06-08')
GROUP BY entity_id
