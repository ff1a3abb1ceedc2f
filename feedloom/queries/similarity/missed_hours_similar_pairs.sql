-- All pairs that the similarity job looks for after the two-day outage.
-- uses: pairs_by_saved_vocabulary
SELECT * EXCLUDE (saved_at)
FROM pairs_by_saved_vocabulary
WHERE saved_at = TIMESTAMP '2024-01-31 00:00:00' AND hour_start < TIMESTAMP '2024-02-02 00:00:00'
