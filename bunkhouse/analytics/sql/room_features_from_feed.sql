WITH latest AS (
    SELECT room_code, feature_codes FROM master_feed WHERE row_type = 'room'
    QUALIFY load_date = max(load_date) OVER (PARTITION BY room_code)
),
listed AS (
    SELECT DISTINCT room_code, feature_code
    FROM (SELECT room_code, unnest(string_split(feature_codes, '|')) AS feature_code FROM latest)
    WHERE feature_code != ''
),
named AS (
    SELECT room_code, array_to_string(list_transform(
        regexp_extract_all(replace(feature_code, '_', ' '), '[\pL\pN]+|[^\pL\pN]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS name
    FROM listed
)
SELECT room_code, room_type_name, count(*)::INT AS feature_count, string_agg(name, ', ' ORDER BY name) AS features
FROM named JOIN rooms USING (room_code) JOIN room_types USING (room_type_id)
GROUP BY ALL
