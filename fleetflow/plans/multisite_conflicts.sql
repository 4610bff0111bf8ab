WITH {{decoded_changes}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC NULLS LAST, site DESC NULLS LAST,
                                 binlog DESC NULLS LAST, pos DESC NULLS LAST, row_index DESC NULLS LAST) AS rn
    FROM changes WHERE order_id IS NOT NULL
)
SELECT order_id, CAST(count(DISTINCT site) AS INTEGER) AS n_sites, count(*) AS n_changes,
       min(commit_ts) AS first_ts, max(commit_ts) AS last_ts,
       any_value(site) FILTER (WHERE rn = 1) AS winner_site,
       any_value(commit_ts) FILTER (WHERE rn = 1) AS winner_commit_ts,
       any_value(CASE WHEN op <> 'D' THEN status END) FILTER (WHERE rn = 1) AS winner_status
FROM ranked GROUP BY order_id HAVING count(DISTINCT site) > 1
