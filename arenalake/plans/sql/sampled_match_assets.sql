-- The entries of each sample with their log addresses.
WITH entries AS (
    SELECT sample_id, generate_subscripts(listed, 1)::INT AS entry_index, unnest(listed) ->> 'id' AS match_id
    FROM (
        SELECT
            sample_id,
            json_extract(try_cast(body AS JSON), '$.data.relationships.matches.data[*]') AS listed
        FROM sample_responses
    )
), addresses AS (
    SELECT match_id, [i FOR i IN included IF (i ->> 'type') = 'asset'][1] ->> '$.attributes.URL' AS log_url
    FROM (
        SELECT match_id, json_extract(try_cast(body AS JSON), '$.included[*]') AS included
        FROM match_responses
    )
)
SELECT *, coalesce(log_url IN (SELECT log_url FROM match_logs), false) AS is_downloaded
FROM entries
LEFT JOIN addresses USING (match_id)
