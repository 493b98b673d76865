SELECT * FROM ad_daily WHERE synced_at < '2025-12-01'
