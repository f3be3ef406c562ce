SELECT shop_id, count(*) FILTER (kind = 'variant') AS variant_lines, count(*) FILTER (kind = 'child') AS child_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'corrupt') AS corrupt_lines,
       count(DISTINCT id_number(id)) AS items, min(line_id) FILTER (kind = 'corrupt') AS first_corrupt_line
FROM read_bulk_export GROUP BY shop_id
