SELECT
    lower(trim(user_identity.email, ' ')) AS user_email,
    count(*) AS events,
    count(*) FILTER (service_name = 'assistant' AND action_name = 'ask_question') AS questions,
    count(*) FILTER (service_name = 'assistant' AND action_name IN ('create_space', 'update_space')) AS space_changes,
    count(*) FILTER (service_name = 'dashboards') AS dashboard_events,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM (SELECT DISTINCT ON (event_id) * FROM audit_log)
WHERE service_name IN ('assistant', 'dashboards')
GROUP BY 1
