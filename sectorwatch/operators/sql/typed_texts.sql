-- The relation `texts` as typed cell rows in common units, each with its sector.
SELECT *, coalesce(node, 'nan') || coalesce(sector, 'nan') AS sector_key
FROM (
    SELECT * EXCLUDE (week_label, radio, metric, availability_number, volume_number, traffic_number)
             REPLACE (
                 round_even(availability_number / 100 * 100, 0) / 100 + 0 AS availability,
                 round_even(volume_number / CASE tech WHEN '2G' THEN 1048576 WHEN '3G' THEN 1024 ELSE 1 END
                            * 100, 0) / 100 + 0 AS volume,
                 coalesce(traffic_number, CASE WHEN tech = '5G' THEN 0 END) AS traffic),
           coalesce(tech = '5G' AND area_code = '11' AND band = '700', false) AS excluded,
           CASE WHEN contains('0W', cell[-1]) THEN '0'
                WHEN contains('1AEIMQX', cell[-1]) THEN '1'
                WHEN contains('2BFJNRUY', cell[-1]) THEN '2'
                WHEN contains('3CGKPSVZ', cell[-1]) THEN '3'
                WHEN contains('DHLT', cell[-1]) THEN '4' END AS sector
    FROM {{parsed_texts}}
    WHERE tech IN ('2G', '3G', '4G', '5G') AND year_week IS NOT NULL
)
