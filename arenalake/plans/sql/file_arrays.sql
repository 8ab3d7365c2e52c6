-- The elements of each day file, or null unless it is a complete JSON array of objects.
SELECT
    file_name,
    CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
        THEN elements END AS envelopes
FROM (
    SELECT
        file_name,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
            THEN json_extract(body, '$[*]') END AS elements
    FROM event_files
)
