"""DuckDB reference query for the service request metrics."""

REQUEST_METRICS = """
SELECT deployment, route, if(http_status IS NULL, 'unanswered', (http_status // 100) || 'xx') AS status_class,
       count(*) AS n_calls, count(*) FILTER (isfinite(latency_ms)) AS n_timed,
       coalesce(sum(latency_ms) FILTER (isfinite(latency_ms)), 0) AS total_latency_ms,
       count(*) FILTER (isfinite(latency_ms) AND latency_ms <= 100) AS n_within_100_ms,
       count(*) FILTER (isfinite(latency_ms) AND latency_ms <= 500) AS n_within_500_ms,
       count(*) FILTER (isfinite(latency_ms) AND latency_ms <= 1000) AS n_within_1000_ms
FROM (SELECT DISTINCT * FROM service_calls) GROUP BY 1, 2, 3"""
