-- The landed lines with every missing mark turned into null.
SELECT delivery_id, line_no, received_at, tech,
       list_filter([COLUMNS(* EXCLUDE (delivery_id, line_no, received_at, tech))],
                   lambda text: text NOT IN ('', 'NA', 'N/A', '#N/A', 'NULL', 'null', 'NaN', 'nan'))[1]
FROM cell_reports
