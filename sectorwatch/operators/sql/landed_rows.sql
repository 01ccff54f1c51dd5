-- Every landed line as a typed cell row, repeats included.
WITH texts AS {{landed_lines}}
FROM {{typed_texts}}
