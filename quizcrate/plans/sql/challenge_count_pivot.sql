SELECT user_id, assessment_items, live_items, video_items, challenge_items
FROM content_counts
WHERE challenge_items > 0
