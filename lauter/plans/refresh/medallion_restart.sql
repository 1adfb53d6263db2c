WITH silver AS ({{silver_table}})
{{view_counts}}
