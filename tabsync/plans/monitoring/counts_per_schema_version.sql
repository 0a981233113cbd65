-- Runs and failures under each schema version.
SELECT source_system, source_table, schema_version, count(*) AS run_count,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       min(run_start) AS first_start, max(run_start) AS last_start
FROM (
    SELECT *, (
        SELECT coalesce(max(schema_version), 0) FROM schema_log s
        WHERE s.source_system = r.source_system AND s.source_table = r.source_table
          AND s.recorded_at <= r.run_start
    ) AS schema_version
    FROM run_log r
    WHERE source_system IS NOT NULL AND source_table IS NOT NULL AND run_start IS NOT NULL
)
GROUP BY source_system, source_table, schema_version
