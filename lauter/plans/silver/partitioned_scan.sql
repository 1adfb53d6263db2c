{{clean_listings}}
