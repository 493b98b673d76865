-- uses: split_names
WITH weeks AS (
    SELECT *, try_cast(regexp_extract(ad_name, 'WK\s?([0-9]+)', 1) AS INT) AS week FROM split_names
)
SELECT ad_name,
       if(regexp_extract(' ' || capitals || ' ', '[\s-](IT|NN)[\s-]', 1) = 'IT', 'IT', 'NN')
           AS iteration_x_netnew,
       nullif(regexp_extract(capitals, if(is_new, 'MINI A|MF|[BVL]', '[FGDEX]')), '')
           AS creativetype,
       nullif(regexp_extract(capitals, '[BALOH]'), '') AS editor,
       nullif(regexp_extract(capitals, 'IO|THS'), '') AS product,
       CASE WHEN 'LC' IN capitals THEN 'strategist_1' WHEN 'ADDO' IN capitals THEN 'strategist_2'
            WHEN 'CPPN' IN capitals THEN 'strategist_3' WHEN 'JKK' IN capitals THEN 'strategist_2'
            ELSE old_tokens[6] END AS creativestrategist,
       CASE WHEN is_new AND week - 1 <= (DATE '9999-12-31' - DATE '2025-01-01') / 7
            THEN DATE '2025-01-01' + (week - 1) * 7 END AS ad_launch_date
FROM weeks
