SELECT *,
       CASE WHEN json_type(response) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (response->>'status') IS DISTINCT FROM 'ok' THEN 'bad_status' END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS response FROM news_polls)
