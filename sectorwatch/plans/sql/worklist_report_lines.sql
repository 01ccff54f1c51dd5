SELECT 0::BIGINT AS position,
       'Regional;ANF;Municipio;IBGE;Classificacao;YearWeek;Station ID;RAN Node;TEC;ref2;VOLUME(sum);'
       || 'TRAFEGO(sum);DISP(mean);VOLUME(median);TRAFEGO(median);DISP(median);VOLUME%;TRAFEGO%;'
       || 'VERIFICAR' AS line
UNION ALL
SELECT position, array_to_string(
    list_transform(
        [region, area_code, municipality, municipality_code, urban_class, year_week, station_id, node,
         tech, sector_key],
        lambda text: CASE WHEN regexp_matches(text, '[;"\r\n]') THEN '"' || replace(text, '"', '""') || '"'
                          ELSE coalesce(text, '') END)
    || list_transform(
        [volume_sum, traffic_sum, availability_mean, volume_baseline, traffic_baseline,
         availability_baseline, volume_delta, traffic_delta],
        lambda number: coalesce(
            replace(regexp_replace(number::VARCHAR::DECIMAL(38, 2)::VARCHAR, '0$', ''), '.', ','), ''))
    || [alert], ';')
FROM {{alert_worklist}}
