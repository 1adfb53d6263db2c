WITH silver AS ({{clean_listings}})
{{view_counts}}
