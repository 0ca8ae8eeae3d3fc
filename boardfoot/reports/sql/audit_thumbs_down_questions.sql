WITH events AS (
    SELECT DISTINCT ON (event_id)
        event_id,
        event_time,
        action_name,
        lower(trim(user_identity.email, ' ')) AS user_email,
        CASE WHEN json_valid(request_params) THEN request_params END AS params
    FROM audit_log
    WHERE service_name = 'assistant'
),
located AS (
    SELECT *, json_extract_string(params, '$.space_id') AS space_id FROM events
)
SELECT
    rating.event_id,
    rating.event_time AS rated_at,
    rating.space_id,
    rating.user_email,
    asked.event_time AS asked_at,
    json_extract_string(asked.params, '$.question') AS question
FROM located rating
LEFT JOIN located asked
    ON asked.action_name = 'ask_question'
    AND asked.user_email = rating.user_email
    AND asked.space_id = rating.space_id
    AND (asked.event_time, asked.event_id) < (rating.event_time, rating.event_id)
WHERE rating.action_name = 'rate_answer' AND json_extract_string(rating.params, '$.rating') = 'down'
QUALIFY row_number() OVER (PARTITION BY rating.event_id ORDER BY asked.event_time DESC, asked.event_id DESC) = 1
