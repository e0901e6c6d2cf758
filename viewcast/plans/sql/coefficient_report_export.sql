-- The JSON report read back equals the coefficient table.
SELECT variable, coefficient, std_err, p_value, is_significant FROM model_terms
