WITH events AS (
    SELECT DISTINCT ON (event_id)
        date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS week_start,
        action_name,
        CASE WHEN json_valid(request_params) THEN request_params END AS params
    FROM audit_log
    WHERE service_name = 'assistant' AND action_name IN ('ask_question', 'rate_answer')
)
SELECT
    week_start,
    json_extract_string(params, '$.space_id') AS space_id,
    count(*) FILTER (action_name = 'ask_question') AS questions,
    count(*) FILTER (action_name = 'rate_answer') AS ratings,
    count(*) FILTER (action_name = 'rate_answer' AND json_extract_string(params, '$.rating') = 'down') AS thumbs_down,
    thumbs_down / nullif(ratings, 0) AS thumbs_down_share
FROM events
GROUP BY 1, 2
