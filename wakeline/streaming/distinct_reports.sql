-- Each typed report once.
-- uses: broadcasts
SELECT DISTINCT * EXCLUDE (date, base_date_time) FROM broadcasts
