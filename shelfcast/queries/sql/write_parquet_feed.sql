SELECT shop_id, coalesce(COLUMNS(* EXCLUDE (shop_id))::TEXT, '')
FROM (SELECT * REPLACE (
          '{' || array_to_string([json_text(one.name) || ': ' || json_text(one.value) FOR one IN variant_dict], ', ') || '}'
              AS variant_dict,
          array_to_string(target_countries, ',') AS target_countries)
      FROM native_records)
