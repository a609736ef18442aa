-- Missing, unreadable and not-available values per day and numeric column.
-- uses: typed_reports
SELECT
    date,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (text IS NULL) AS n_missing,
    count(*) FILTER (text IS NOT NULL AND value IS NULL) AS n_unreadable,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
    count(*) FILTER (value = code) AS n_not_available,
    min(value) FILTER (isfinite(value) AND value IS DISTINCT FROM code) AS min_value,
    max(value) FILTER (isfinite(value) AND value IS DISTINCT FROM code) AS max_value
FROM (
    SELECT date, unnest([
        {'column_name': 'latitude', 'text': raw.latitude, 'value': latitude, 'code': 91},
        {'column_name': 'longitude', 'text': raw.longitude, 'value': longitude, 'code': 181},
        {'column_name': 'sog', 'text': raw.sog, 'value': sog, 'code': 102.3},
        {'column_name': 'cog', 'text': raw.cog, 'value': cog, 'code': 360},
        {'column_name': 'heading', 'text': raw.heading, 'value': heading, 'code': 511},
        {'column_name': 'vessel_type', 'text': raw.vessel_type, 'value': vessel_type, 'code': NULL},
        {'column_name': 'status', 'text': raw.status, 'value': status, 'code': NULL},
        {'column_name': 'length', 'text': raw.length, 'value': length, 'code': NULL},
        {'column_name': 'width', 'text': raw.width, 'value': width, 'code': NULL},
        {'column_name': 'draft', 'text': raw.draft, 'value': draft, 'code': NULL},
        {'column_name': 'cargo', 'text': raw.cargo, 'value': cargo, 'code': NULL}
    ], recursive := true)
    FROM typed_reports
    WHERE mmsi IS NOT NULL AND date IS NOT NULL
)
GROUP BY ALL
