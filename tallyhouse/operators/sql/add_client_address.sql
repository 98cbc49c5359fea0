SELECT tax_id, left(trim(city, ' ') || ',ul.' || street, 100) AS address FROM addresses
