-- uses: envelopes
-- Each record's texts and numbers, as a map from field name to text.
WITH listed AS (
    SELECT
        * EXCLUDE (records),
        (generate_subscripts(records, 1) - 1)::INT AS record_no,
        unnest(records) AS record
    FROM envelopes
)
SELECT
    *,
    map_from_entries([
        (name, record ->> name) FOR name IN json_keys(record)
        IF (record -> name)::VARCHAR ~ '(?s)("|-?\d).*'
    ]) AS f
FROM listed
