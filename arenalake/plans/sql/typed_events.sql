-- The earliest Bronze delivery of each event id, with typed fields.
-- uses: deliveries
SELECT * FROM deliveries WHERE stage = 'bronze' AND is_first_of_id
