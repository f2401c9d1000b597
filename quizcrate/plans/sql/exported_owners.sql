-- The profiles and paths of the kept owners whose username is usable.
SELECT p.*, folder, archive FROM owner_profiles p JOIN bundle_paths USING (user_id) WHERE status = 'ok'
