"""DuckDB SQL for ``files``. SQL cannot decompress a column, so the loads are checked against a serial loader."""

PENDING_FILES = r"""
WITH listed AS (
    SELECT path, md5(content) AS digest, octet_length(content)::BIGINT AS size_bytes
    FROM snapshot_files WHERE regexp_matches(path, 'd\d{2}_text_meta_\d{4}_\d{2}_\d{2}.txt')
)
SELECT path, try_strptime(regexp_extract(path, '\d{4}_\d{2}_\d{2}'), '%Y_%m_%d')::DATE AS file_date, digest, size_bytes,
       CASE WHEN digest IN (SELECT digest FROM ingest_ledger WHERE processed) THEN 'done'
            WHEN row_number() OVER (PARTITION BY digest ORDER BY path) > 1 THEN 'copy'
            WHEN digest IN (SELECT digest FROM ingest_ledger) THEN 'retry'
            ELSE 'new' END AS status
FROM listed
"""
