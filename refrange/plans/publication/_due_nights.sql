-- The nights that are due and can go out, each with the first night and the size of its sample.
SELECT *, min(id) OVER visit AS first_night_id, count(*) OVER visit AS occurrences
FROM (SELECT *, {{_public_place}} FROM nights)
WHERE NOT autogenerated AND occurrence_id IS NULL AND sensitivity < 3 AND sref IS NOT NULL
WINDOW visit AS (
    PARTITION BY entered_sref, entered_sref_system, date_start, group_id, location_name, sensitivity,
        detector_make_id, detector_model, detector_height_m, roost_within_25m, activity_elevated_by_roost,
        linear_feature_adjacent_id, linear_feature_25m_id, anthropogenic_feature_adjacent_id,
        anthropogenic_feature_25m_id, temperature_c, rainfall_id, wind_speed_mph)
