-- Fixes with the step from the one before.
-- uses: steps
SELECT * EXCLUDE (prev, next) FROM steps
