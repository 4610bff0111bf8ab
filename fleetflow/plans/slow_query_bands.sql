WITH {{slow_records}}
SELECT instance_id,
       CASE WHEN query_time_s >= 30 THEN '>=30s' WHEN query_time_s >= 10 THEN '10-30s'
            WHEN query_time_s >= 5 THEN '5-10s' WHEN query_time_s >= 2 THEN '2-5s'
            WHEN query_time_s >= 1 THEN '1-2s' WHEN query_time_s >= 0 THEN '<1s' END AS band,
       count(*) AS n_statements, sum(query_time_s) AS total_time_s
FROM slow_statements WHERE query_time_s >= 0
GROUP BY ALL
