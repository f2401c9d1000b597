SELECT * EXCLUDE (folder, archive), folder || '/metadata.json' AS path FROM exported_owners
