-- Not-return counts per value of level, tenure, gender, ethnicity and meal support.
SELECT dimension, segment, count(*) AS row_count, count(*) FILTER (WHERE attrited) AS not_returned,
       count(*) FILTER (WHERE attrited) / count(*) AS not_returned_share
FROM (
  SELECT 'level' AS dimension, level AS segment, attrited FROM training_table
  UNION ALL SELECT 'tenure', tenure, attrited FROM training_table
  UNION ALL SELECT 'gender', gender, attrited FROM training_table
  UNION ALL SELECT 'ethnicity', ethnicity, attrited FROM training_table
  UNION ALL SELECT 'meal_support', CASE WHEN meal_support THEN 'true' WHEN NOT meal_support THEN 'false' END, attrited
  FROM training_table)
GROUP BY dimension, segment
