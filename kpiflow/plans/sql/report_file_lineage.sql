-- Which stored report file was taken per run date, family and market, and which were not.
WITH files AS (
    SELECT file_path, max(modified_at) AS modified_at, bool_or(line_no > 0) AS has_rows,
           regexp_extract(file_path, '(?:^|/)(\d{4}-\d{2}-\d{2})_(summary-(?:differences|groups|targets))-([^/]+)-\d+\.csv$',
                          ['day', 'family', 'market']) AS n
    FROM report_lines GROUP BY file_path
),
named AS (
    SELECT file_path, modified_at, has_rows, try_cast(nullif(n.day, '') AS DATE) AS run_date,
           CASE WHEN run_date IS NOT NULL THEN n.family END AS family,
           CASE WHEN run_date IS NOT NULL THEN CASE WHEN upper(n.market) = 'OTHERS' THEN 'Others' ELSE n.market END END AS market
    FROM files
),
usable AS (SELECT * FROM named WHERE has_rows AND run_date IS NOT NULL),
taken AS (
    SELECT run_date, family, market, file_path AS taken,
           run_date = max(run_date) OVER (PARTITION BY family, market) AS newest
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY run_date, family, market ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT n.file_path, n.run_date, n.family, n.market, n.modified_at,
       CASE WHEN u.file_path IS NULL THEN 'skipped' WHEN taken = n.file_path THEN 'taken' ELSE 'superseded' END AS status,
       CASE WHEN u.file_path IS NOT NULL AND taken <> n.file_path THEN taken END AS superseded_by,
       coalesce(u.file_path IS NOT NULL AND taken = n.file_path AND newest, false) AS in_snapshot
FROM named n LEFT JOIN usable u USING (file_path)
LEFT JOIN taken t ON t.run_date = n.run_date AND t.family = n.family AND t.market = n.market
