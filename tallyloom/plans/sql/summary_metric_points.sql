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
), stats AS (
    SELECT *, unnest(summary) AS stat FROM metrics
), fields AS (
    SELECT
        capture_id, service, host_port, 'hikaricp.connections' AS measurement, name[22:] AS pool_type,
        stat.statistic AS field_name, stat.value AS field_value, ts_ns
    FROM stats
    WHERE starts_with(name, 'hikaricp.connections.') AND stat.statistic <> 'MAX'
    UNION ALL
    SELECT
        capture_id,
        service,
        host_port,
        split_part(name, '.', 1),
        NULL,
        name[strpos(name, '.') + 1:],
        stat.value,
        ts_ns
    FROM stats
    WHERE (starts_with(name, 'hibernate.') OR starts_with(name, 'deferredresult.')) AND len(summary) = 1
    UNION ALL
    SELECT capture_id, service, host_port, 'hibernate', NULL, 'failure', m.data[1].value, ts_ns
    FROM (SELECT *, unnest(measurements) AS m FROM metrics WHERE name = 'hibernate.transactions')
    WHERE len(m.tags) = 1 AND m.tags[1].key = 'result' AND m.tags[1].value = 'failure'
)
SELECT * FROM fields WHERE field_value IS NOT NULL
