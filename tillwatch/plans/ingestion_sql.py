"""DuckDB reference SQL for the inbox listing and load order."""

INBOX_LISTING = r"""
SELECT path, filename, source_name, file_dt,
       CASE WHEN source_name IS NULL THEN 'ignored' WHEN file_dt IS NULL THEN 'bad_date'
            WHEN filename IN (SELECT filename FROM meta_load_files) THEN 'loaded' ELSE 'new' END AS state,
       size_bytes
FROM (
    SELECT path, split_part(path, '/', -1) AS filename, octet_length(content) AS size_bytes,
           if(regexp_full_match(path, '[^/]*/(transactions_\d{8}\.txt|(terminals|passport_blacklist)_\d{8}\.xlsx)'),
              regexp_extract(filename, '(.*)_', 1), NULL) AS source_name,
           if(source_name IS NULL, NULL, try_strptime(regexp_extract(filename, '\d{8}'), '%d%m%Y')::DATE) AS file_dt
    FROM inbox_files
)
"""

LOAD_ORDER = f"""
SELECT filename, (row_number() OVER (ORDER BY source_name = 'transactions', file_dt, source_name))::INT AS load_seq,
       source_name, file_dt, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
       if(source_name = 'transactions', file_dt, NULL) AS report_day
FROM ({INBOX_LISTING})
WHERE state = 'new'
GROUP BY filename, source_name, file_dt
"""
