-- Coefficient against -log10(p + 1e-10) per term.
SELECT variable, coefficient, -log10(p_value + 1e-10) AS neg_log10_p,
       CASE WHEN p_value < 0.05 THEN 'significant' ELSE 'not significant' END AS flag
FROM model_terms WHERE variable <> 'Intercept'
