WITH RECURSIVE passes AS (
    SELECT log_id, message, 0 AS hits, [
        'madeup-drop-phrase',
        'shp(at|ca|pa|ss)_[A-Za-z0-9]{8,}',
        'sk-[A-Za-z0-9_-]{16,}',
        '(?i)(bearer|token|api[_-]?key|password)[\t-\r\x1c-\x20\x85\p{Z}]*[:=][\t-\r\x1c-\x20\x85\p{Z}]*[^\t-\r\x1c-\x20\x85\p{Z}]+',
        '(?i)https://chat\.example/api/webhooks/[^\t-\r\x1c-\x20\x85\p{Z}]+',
        '://[^/:@\t-\r\x1c-\x20\x85\p{Z}]+:[^/@\t-\r\x1c-\x20\x85\p{Z}]+@'] AS patterns
    FROM log_messages
    UNION ALL
    SELECT log_id, regexp_replace(message, patterns[1], '***', 'g'),
           hits + coalesce(len(regexp_extract_all(message, patterns[1])), 0)::INT, patterns[2:]
    FROM passes WHERE len(patterns) > 0
)
SELECT log_id, message, hits FROM passes WHERE len(patterns) = 0
