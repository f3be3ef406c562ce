-- The saved states with their fingerprints unpacked.
SELECT shop_id, item_id, in_utc(saved_at) AS saved_at, version, fingerprint, legacy,
       pieces[1] AS availability, pieces[2] AS price, pieces[3] AS sale_price, pieces[4] AS title, pieces[5] AS group_id
FROM (SELECT *, NOT contains(fingerprint, chr(31)) AS legacy,
             string_split(fingerprint, if(legacy, '|', chr(31))) || ['', '', '', ''] AS pieces
      FROM saved_states)
