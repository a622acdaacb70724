-- Listing labels of cities and stores.
WITH cl AS (SELECT c.id, c.name, c.name || ' (' || co.name || ')' AS label, co.name AS country
            FROM cities c LEFT JOIN countries co ON co.id = c.country_id)
SELECT 'city' AS kind, id, label, country AS parent, country, NULL::VARCHAR AS address_preview FROM cl
UNION ALL
SELECT 'store', s.id, s.name, cl.label, cl.country,
       CASE WHEN s.address IS NULL OR s.address = '' THEN '-' WHEN length(s.address) > 50 THEN substr(s.address, 1, 50) || '...' ELSE s.address END
FROM stores s LEFT JOIN cl ON cl.id = s.city_id
