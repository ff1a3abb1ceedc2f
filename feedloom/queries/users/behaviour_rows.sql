-- uses: event_rows
SELECT * EXCLUDE (in_log, read_text) FROM event_rows WHERE in_log
