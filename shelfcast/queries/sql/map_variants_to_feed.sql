SELECT m.* REPLACE (if(o.fetch_seq IS NULL, d.description, o.value) AS description)
FROM mapped_rows m
JOIN feed_descriptions d ON d.fetch_seq = m.fetch_seq
LEFT JOIN metafield_overrides o ON o.fetch_seq = m.fetch_seq AND o.feed_field = 'description'
