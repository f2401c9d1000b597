SELECT user_id AS id, username, email, google_email AS googleEmail,
       {'all': all_items, 'poolItems': pool_items, 'challengeItems': challenge_items,
        'assessmentItems': assessment_items, 'liveItems': live_items, 'videoItems': video_items} AS itemCounts,
       recent_items AS recentItemCount
FROM owner_profiles
