-- Up to ten significant terms with the smallest p-values.
WITH r AS (
  SELECT row_number() OVER (ORDER BY p_value ASC, variable ASC) AS rank, variable, coefficient, p_value
  FROM model_terms WHERE p_value < 0.05 AND variable <> 'Intercept'
)
SELECT CAST(rank AS INTEGER) AS rank, variable, coefficient, p_value FROM r WHERE rank <= 10
