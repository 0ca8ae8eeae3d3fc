SELECT *
FROM audit_log
WHERE service_name IN ('assistant', 'dashboards')
ORDER BY event_time DESC, event_id DESC
LIMIT 100
