-- The counts of a profile for every ownerId that has entries.
SELECT user_id,
       count(*) AS all_items,
       count(*) FILTER (source = 'pool') AS pool_items,
       count(*) FILTER (source = 'challenge') AS challenge_items,
       count(*) FILTER (kind = 'assessment') AS assessment_items,
       count(*) FILTER (kind = 'live') AS live_items,
       count(*) FILTER (kind = 'video') AS video_items,
       count(*) FILTER (recent) AS recent_items
FROM entries
GROUP BY user_id
