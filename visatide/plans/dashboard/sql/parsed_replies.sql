-- Every reply with its body as JSON, or null where the body is no JSON object.
SELECT *, if(regexp_matches(body, '^\s*\{'), try_cast(body AS JSON), NULL) AS document
FROM engine_replies
