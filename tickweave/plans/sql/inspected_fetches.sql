SELECT *,
       CASE WHEN json_type(response) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(response, '$.observations') IS DISTINCT FROM 'ARRAY' THEN 'no_observations'
       END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS response FROM macro_fetches)
