WITH captures AS (
    SELECT DISTINCT
        *,
        epoch(date_trunc('second', captured_at))::BIGINT * 1000000000 AS ts_ns,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM service_captures
    WHERE kind = 'actuator' AND status_code = 200
), metrics AS (
    SELECT
        capture_id,
        service,
        host_port,
        ts_ns,
        generate_subscripts(items, 1)::INT AS metric_no,
        unnest(items, max_depth := 2)
    FROM (
        SELECT *, from_json(document, '[{
            "name": "VARCHAR",
            "summary": [{"statistic": "VARCHAR", "value": "DOUBLE"}],
            "measurements": [{
                "tags": [{"key": "VARCHAR", "value": "VARCHAR"}],
                "data": [{"statistic": "VARCHAR", "value": "DOUBLE"}]
            }]
        }]') AS items
        FROM captures
    )
)
SELECT
    capture_id,
    metric_no,
    service,
    host_port,
    coalesce([s.value FOR s IN summary IF s.statistic = 'COUNT'][-1], 0) AS request_count,
    coalesce([s.value FOR s IN summary IF s.statistic = 'TOTAL_TIME'][-1], 0) AS total_time,
    CASE WHEN request_count > 0 THEN total_time / request_count ELSE 0 END AS avg_time,
    coalesce(list_sum([
        [s.value FOR s IN m.data IF s.statistic = 'COUNT'][1]
        FOR m IN measurements
        IF len([t FOR t IN m.tags IF t.key = 'status' AND regexp_full_match(t.value, '[+]?0*[45][0-9][0-9]')]) > 0
    ]), 0) AS error_count,
    ts_ns
FROM metrics
WHERE name = 'http.server.requests'
