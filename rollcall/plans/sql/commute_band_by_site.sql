-- Commute bands of enriched scoring rows per site, with their share of the site's rows.
SELECT site, commute, commute_bin, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM enriched_scoring_table GROUP BY site, commute, commute_bin
