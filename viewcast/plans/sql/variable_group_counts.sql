-- Terms and significant terms per variable group (first matching name rule).
WITH g AS (
  SELECT CASE WHEN contains(variable, 'category') THEN 'category'
              WHEN contains(variable, 'period') THEN 'period'
              WHEN contains(variable, 'title') THEN 'title'
              WHEN contains(variable, 'channel') THEN 'channel'
              WHEN contains(variable, 'desc') OR contains(variable, 'tag') THEN 'content'
              WHEN contains(variable, 'weekend') THEN 'time'
              WHEN contains(variable, 'Intercept') THEN 'intercept'
              ELSE 'other' END AS group_name,
         is_significant
  FROM model_terms
)
SELECT group_name, count(*) AS terms, count(*) FILTER (WHERE is_significant) AS significant FROM g GROUP BY group_name
