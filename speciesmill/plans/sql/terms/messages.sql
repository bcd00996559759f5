-- The queue's messages, each once, with the reason why one is not valid.
SELECT msg_partition, msg_offset, timezone('UTC', appended_at) AS appended_at, payload,
  json_extract_string(body, '$.request_id') AS request_id,
  json_extract_string(body, '$.image_urls[*]') AS image_urls,
  CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN json_type(body, '$.request_id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_request_id'
    WHEN json_type(body, '$.image_urls') IS DISTINCT FROM 'ARRAY'
      OR NOT list_has_all(['VARCHAR'], json_type(body, '$.image_urls[*]')) THEN 'bad_image_urls'
  END AS reason
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM request_messages)
