-- Settings with lower-case names, one row per (instance, collection, name), and the
-- comparison form of each value.
nsettings AS (
    SELECT * EXCLUDE (rn), lower(trim(param_value)) AS norm_value FROM (
        SELECT *, lower(param_name) AS param,
               row_number() OVER (PARTITION BY instance_id, collected_at, lower(param_name)
                                  ORDER BY param_name, param_value NULLS LAST) AS rn
        FROM instance_settings) WHERE rn = 1
)
