SELECT
    file_name,
    count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status <> 'ok') AS rejected_lines,
    count(*) FILTER (status = 'ok' AND account_id IS NULL) AS missing_id_lines,
    coalesce(fsum(amount_donated_lifetime), 0) AS lifetime_total
FROM account_export_ingest
GROUP BY file_name
