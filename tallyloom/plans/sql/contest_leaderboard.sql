WITH captures AS (
    SELECT DISTINCT
        *,
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM service_captures
    WHERE kind = 'ranking' AND status_code = 200
), entries AS (
    SELECT capture_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS entry_no
    FROM (SELECT capture_id, json_extract(document, '$.data[*]') AS items FROM captures)
), entrants AS (
    SELECT
        capture_id,
        entry_no,
        item ->> '$.phone' AS phone,
        (item ->> '$.rank')::INT AS entry_rank,
        item ->> '$.user.entranceYear' AS entrance_year,
        item ->> '$.user.avatar' AS avatar,
        item ->> '$.user.major' AS major,
        item ->> '$.user.name' AS entrant_name,
        item ->> '$.user.school' AS school,
        (item ->> '$.votes')::BIGINT AS votes
    FROM entries
)
SELECT *, nullif(count(school) OVER (PARTITION BY capture_id, school), 0) AS school_entrants FROM entrants
