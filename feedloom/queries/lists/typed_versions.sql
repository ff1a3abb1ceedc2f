-- Every stored version with its list read as ids.
WITH numbers AS (
    SELECT *, [try_cast(digits AS BIGINT) FOR digits IN regexp_extract_all(article_list, '[0-9]+')] AS ids
    FROM list_store
)
SELECT user_id, channel_id, list_kind, version_ts,
       regexp_full_match(article_list, '\[ *([0-9]+ *(, *[0-9]+ *)*)?\]') AND list_count(ids) = len(ids) AS well_formed,
       CASE WHEN well_formed THEN [id FOR id, place IN ids IF list_position(ids, id) = place] ELSE [] END AS article_ids
FROM numbers
