-- uses: known_entities
SELECT *, ifnull(http_status = 200 AND json_type(document, '$.records') = 'ARRAY', false) AS usable
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_pages JOIN known_entities USING (source, entity))
