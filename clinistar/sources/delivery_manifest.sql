-- Per delivery: records after the header, and whether it rewrites a path or is current.
SELECT delivery_seq, file_path, table_name, arrived_at,
       GREATEST(len(list_filter(string_split_regex(regexp_replace(content, '"[^"]*"', '', 'g'), '\r?\n'), lambda x: x <> '')) - 1, 0) AS records,
       delivery_seq > MIN(delivery_seq) OVER (PARTITION BY file_path) AS replaces_earlier,
       delivery_seq = MAX(delivery_seq) OVER (PARTITION BY file_path) AS current
FROM landed_files
