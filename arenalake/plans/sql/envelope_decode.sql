-- The envelope and lineage of each topic record.
-- uses: topic_envelopes
SELECT * EXCLUDE (is_object, record_key, record_value) FROM topic_envelopes
