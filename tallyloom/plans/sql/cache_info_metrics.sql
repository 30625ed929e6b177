WITH captures AS (
    SELECT DISTINCT
        *,
        epoch(date_trunc('second', captured_at))::BIGINT * 1000000000 AS ts_ns,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM service_captures
    WHERE kind = 'cache_info' AND status_code = 200
), wanted AS (
    SELECT *, unnest([
        'connected_clients', 'blocked_clients', 'used_memory', 'used_memory_rss', 'used_memory_peak', 'used_memory_lua',
        'total_connections_received', 'total_commands_processed', 'instantaneous_ops_per_sec', 'total_net_input_bytes',
        'total_net_output_bytes', 'keyspace_hits', 'keyspace_misses', 'used_cpu_sys', 'used_cpu_user'
    ] || coalesce(['db0.' || key FOR key IN json_keys(document, '$.db0')], [])) AS metric_name
    FROM captures
)
SELECT capture_id, metric_name, host_port, (document ->> ('$.' || metric_name))::DOUBLE AS metric_value, ts_ns
FROM wanted
WHERE json_type(document, '$.' || metric_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
