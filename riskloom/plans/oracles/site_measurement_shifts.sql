WITH idx AS (
    SELECT redcap_data_access_group AS site, CAST(year(exported_at AT TIME ZONE 'UTC') AS INT) AS year, *
    FROM registry_export WHERE redcap_event_name = 'index_surgery_arm_1'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1),
long AS (
    SELECT record_id, site, year, feature, CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?') THEN CAST(trim(v) AS DOUBLE) END AS value
    FROM (SELECT record_id, site, year, unnest([
        {'feature': 'age', 'v': CAST(age AS VARCHAR)}, {'feature': 'bmi', 'v': CAST(bmi AS VARCHAR)}, {'feature': 'wcc', 'v': CAST(wcc AS VARCHAR)},
        {'feature': 'hb', 'v': CAST(hb AS VARCHAR)}, {'feature': 'haematocrit', 'v': CAST(haematocrit AS VARCHAR)},
        {'feature': 'platelets', 'v': CAST(platelets AS VARCHAR)}, {'feature': 'creatinine', 'v': CAST(creatinine AS VARCHAR)},
        {'feature': 'urea', 'v': CAST(urea AS VARCHAR)}, {'feature': 'sodium', 'v': CAST(sodium AS VARCHAR)},
        {'feature': 'cci_total', 'v': CAST(cci_total AS VARCHAR)}, {'feature': 'score1', 'v': CAST(score1 AS VARCHAR)},
        {'feature': 'albumin', 'v': albumin}, {'feature': 'potassium', 'v': potassium}, {'feature': 'inr', 'v': inr},
        {'feature': 'fibrinogen', 'v': fibrinogen}], recursive := true) FROM idx)),
years AS (SELECT DISTINCT site, year FROM idx),
pairs AS (
    SELECT y.site, y.year, l.feature, l.value, l.year = y.year AS now
    FROM years y JOIN long l ON l.site IS NOT DISTINCT FROM y.site AND l.year <= y.year),
sized AS (
    SELECT site, year, feature, count(*) FILTER (WHERE now) AS patients, count(*) FILTER (WHERE NOT now) AS earlier_patients,
        count(value) FILTER (WHERE now) AS k, count(value) FILTER (WHERE NOT now) AS e,
        median(value) FILTER (WHERE now) - median(value) FILTER (WHERE NOT now) AS median_change
    FROM pairs GROUP BY ALL HAVING count(*) FILTER (WHERE NOT now) > 0),
steps AS (
    SELECT site, year, feature, value,
        sum(count(*) FILTER (WHERE now)) OVER w AS a, sum(count(*) FILTER (WHERE NOT now)) OVER w AS b
    FROM pairs WHERE value IS NOT NULL GROUP BY site, year, feature, value
    WINDOW w AS (PARTITION BY site, year, feature ORDER BY value)),
gaps AS (
    SELECT z.site, z.year, z.feature, max(abs(a / k - b / e)) AS distance
    FROM steps s JOIN sized z ON s.site IS NOT DISTINCT FROM z.site AND s.year = z.year AND s.feature = z.feature
    WHERE k > 0 AND e > 0 GROUP BY ALL)
SELECT z.site, z.year, z.feature, patients, earlier_patients, 1 - k / patients AS missing, 1 - e / earlier_patients AS earlier_missing,
    distance, median_change
FROM sized z LEFT JOIN gaps g ON g.site IS NOT DISTINCT FROM z.site AND g.year = z.year AND g.feature = z.feature
