-- Each vessel's last fix.
-- uses: fixes
SELECT * EXCLUDE (day) FROM fixes QUALIFY timestamp = max(timestamp) OVER (PARTITION BY mmsi)
