-- Entities with more than one enriched scoring row.
SELECT entity_id, count(*) AS row_count, count(DISTINCT site) AS sites, count(DISTINCT next_site) AS next_sites,
       count(DISTINCT commute_bin) AS commute_bins
FROM enriched_scoring_table GROUP BY entity_id HAVING count(*) > 1
