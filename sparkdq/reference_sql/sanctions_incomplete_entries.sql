-- Sanctions rows lacking a name, a country or both.
SELECT entry_id, load_date, entity_name, country,
       CASE WHEN (entity_name IS NULL OR entity_name = '') AND (country IS NULL OR country = '') THEN 'both'
            WHEN entity_name IS NULL OR entity_name = '' THEN 'entity_name' ELSE 'country' END AS missing
FROM sanctions_list
WHERE entity_name IS NULL OR entity_name = '' OR country IS NULL OR country = ''
