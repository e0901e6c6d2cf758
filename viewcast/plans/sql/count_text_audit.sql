-- How each text count column converts to numbers.
SELECT 'view_count' AS column_name,
         count(*) FILTER (WHERE regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS parsed,
         count(*) FILTER (WHERE view_count IS NULL OR NOT regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS zero_filled,
         count(*) FILTER (WHERE regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_matches(view_count, '[eE]')) AS exponent_form,
         count(*) FILTER (WHERE regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND view_count <> trim(view_count)) AS padded,
         count(*) FILTER (WHERE regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(view_count) AS DOUBLE) = 0) AS zero_value,
         count(*) AS total
  FROM videos
UNION ALL
SELECT 'likes' AS column_name,
         count(*) FILTER (WHERE regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS parsed,
         count(*) FILTER (WHERE likes IS NULL OR NOT regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS zero_filled,
         count(*) FILTER (WHERE regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_matches(likes, '[eE]')) AS exponent_form,
         count(*) FILTER (WHERE regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND likes <> trim(likes)) AS padded,
         count(*) FILTER (WHERE regexp_full_match(trim(likes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(likes) AS DOUBLE) = 0) AS zero_value,
         count(*) AS total
  FROM videos
UNION ALL
SELECT 'comment_count' AS column_name,
         count(*) FILTER (WHERE regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS parsed,
         count(*) FILTER (WHERE comment_count IS NULL OR NOT regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS zero_filled,
         count(*) FILTER (WHERE regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_matches(comment_count, '[eE]')) AS exponent_form,
         count(*) FILTER (WHERE regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND comment_count <> trim(comment_count)) AS padded,
         count(*) FILTER (WHERE regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(comment_count) AS DOUBLE) = 0) AS zero_value,
         count(*) AS total
  FROM videos
