-- The 20 terms with the largest absolute coefficient, intercept excluded.
WITH r AS (
  SELECT row_number() OVER (ORDER BY abs(coefficient) DESC, variable ASC) AS rank, variable, coefficient,
         abs(coefficient) AS abs_coefficient,
         CASE WHEN coefficient > 0 THEN 'positive' WHEN coefficient < 0 THEN 'negative' ELSE 'zero' END AS direction,
         is_significant
  FROM model_terms WHERE variable <> 'Intercept'
)
SELECT CAST(rank AS INTEGER) AS rank, variable, coefficient, abs_coefficient, direction, is_significant FROM r WHERE rank <= 20
