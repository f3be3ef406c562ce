-- The feed records as JSON holds them: options once per name and sorted, and no null entries.
WITH options AS (
    SELECT record_id, list({'name': name, 'value': value} ORDER BY name) AS options
    FROM (SELECT record_id, entry.name AS name, arg_max(entry.value, place) AS value
          FROM (SELECT record_id, unnest(variant_dict) AS entry, generate_subscripts(variant_dict, 1) AS place
                FROM feed_records)
          WHERE entry.name IS NOT NULL AND entry.value IS NOT NULL
          GROUP BY ALL)
    GROUP BY record_id
)
SELECT r.* EXCLUDE (record_id, extra_fields) REPLACE (
           if(variant_dict IS NULL, NULL, coalesce(options, [])) AS variant_dict,
           [code FOR code IN target_countries IF code IS NOT NULL] AS target_countries)
FROM feed_records r LEFT JOIN options USING (record_id)
