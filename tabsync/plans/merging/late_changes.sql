-- The member changes without a time, or more than a day behind the changes before them.
SELECT *, floor((epoch_us(mark_before) - epoch_us(updated_at)) / 1000000)::BIGINT AS lag_seconds
FROM (
    SELECT *, max(updated_at) OVER earlier AS mark_before
    FROM (SELECT DISTINCT update_id, member_id, updated_at FROM member_updates)
    WINDOW earlier AS (ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE updated_at IS NULL OR updated_at < mark_before - INTERVAL 24 HOURS
