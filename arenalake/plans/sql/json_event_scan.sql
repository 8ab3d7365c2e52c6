-- The envelopes of the day files.
-- uses: file_envelopes
SELECT * REPLACE (position::INT AS position) FROM file_envelopes
