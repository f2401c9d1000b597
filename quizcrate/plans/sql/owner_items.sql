SELECT * FROM project_item_record SEMI JOIN owner_profiles USING (user_id)
