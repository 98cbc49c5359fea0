SELECT entity_id,
       postcode || ' ' || city || ',' || street || ' ' || house_no
           || if(trim(flat_no, ' ') = '', '', ' m: ' || flat_no) AS address
FROM entities
