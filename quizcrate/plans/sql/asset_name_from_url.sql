SELECT DISTINCT url, asset_name FROM extract_asset_urls
