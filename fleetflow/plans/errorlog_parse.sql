WITH {{error_events}}
SELECT * FROM error_events
