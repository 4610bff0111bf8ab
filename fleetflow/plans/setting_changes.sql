WITH {{normalised_settings}},
seq AS (
    SELECT *, lag(collected_at) OVER w AS prev_at, lag(param_value) OVER w AS old_value,
              lag(norm_value) OVER w AS prev_norm
    FROM nsettings WINDOW w AS (PARTITION BY instance_id, param ORDER BY collected_at)
)
SELECT instance_id, param AS param_name, prev_at, collected_at AS changed_at, old_value,
       param_value AS new_value
FROM seq WHERE prev_at IS NOT NULL AND norm_value IS DISTINCT FROM prev_norm
