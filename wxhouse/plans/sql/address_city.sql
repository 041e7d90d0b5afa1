-- Each place's 'city' address entry, '' when there is none.
SELECT place_id,
       CASE WHEN list_contains(map_keys(address), 'city') THEN address['city'] ELSE '' END AS city
FROM gazetteer
