-- uses: lifetime_totals
SELECT ad_name, net_spend,
       translate(ad_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
       regexp_replace(trim(regexp_replace(lowered, '[ \t\r\n]+', ' ', 'g'), ' '),
                      '( - copy( [0-9]+)?)+$', '') AS canonical_name
FROM lifetime_totals
