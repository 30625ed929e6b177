WITH captures AS (
    SELECT DISTINCT *
    FROM service_captures
    WHERE kind = 'consumer_group' AND status_code = 200
), lines AS (
    SELECT
        capture_id,
        generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
        service AS consumer_group,
        topic,
        regexp_extract_all(unnest(string_split(body, chr(10))), '\S+') AS fields
    FROM captures
), partitions AS (
    SELECT *, [try_cast(regexp_extract(field, '^[+-]?[0-9]+$') AS BIGINT) FOR field IN fields] AS numbers
    FROM lines
    WHERE len(fields) >= 5 AND fields[1] = topic
), labelled AS (
    SELECT *, '{group="' || consumer_group || '",topic="' || topic || '",partition="' || numbers[2] || '"} ' AS labels
    FROM partitions
    WHERE numbers[2] IS NOT NULL
)
SELECT
    capture_id,
    line_no,
    consumer_group,
    topic,
    numbers[2]::INT AS partition_no,
    numbers[4] AS end_offset,
    numbers[5] AS consumer_lag,
    'kafkaEndOffsetMetric' || labels || end_offset AS end_offset_sample,
    'kafkaLagMetric' || labels || consumer_lag AS lag_sample
FROM labelled
