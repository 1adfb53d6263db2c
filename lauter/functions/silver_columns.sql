id, name, brewery_type, address_1, address_2, address_3, city, postal_code,
longitude, latitude, phone, website_url, country, state
