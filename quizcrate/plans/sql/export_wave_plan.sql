SELECT *, (1 + 10 * bytes_before // sum(total_bytes) OVER ())::INTEGER AS wave
FROM (
    SELECT user_id, row_number() OVER queue AS position, total_bytes,
           (sum(total_bytes) OVER queue - total_bytes)::BIGINT AS bytes_before
    FROM exported_owners JOIN bundle_size_forecast USING (user_id)
    WINDOW queue AS (ORDER BY recent_items DESC, all_items DESC, user_id)
)
