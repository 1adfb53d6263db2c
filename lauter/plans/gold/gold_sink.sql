{{gold_views}}
