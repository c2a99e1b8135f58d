-- Each chain is walked link by link until it ends or comes back to a station it has passed.
-- uses: silver_sessions
WITH RECURSIVE links AS (
    SELECT site, station_id, replaces_station_id AS link
    FROM station_changes
    QUALIFY row_number() OVER (PARTITION BY site, station_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
), walk AS (
    SELECT site, station_id, station_id AS reached, [station_id] AS passed FROM links
    UNION ALL
    SELECT w.site, w.station_id, link, list_append(passed, link)
    FROM walk AS w JOIN links AS l ON l.site = w.site AND l.station_id = reached
    WHERE NOT list_contains(passed, link)
), ends AS (
    SELECT site, station_id, reached AS origin_station_id, (len(passed) - 1)::INT AS generation
    FROM walk AS w ANTI JOIN links AS l ON l.site = w.site AND l.station_id = reached AND link IS NOT NULL
), energy AS (
    SELECT site, station_id, sum(energy_delivered_kwh) AS kwh FROM silver_sessions GROUP BY ALL
)
SELECT
    site,
    station_id,
    origin_station_id,
    generation,
    CASE
        WHEN generation IS NOT NULL THEN coalesce(sum(kwh) OVER (PARTITION BY site, origin_station_id), 0)
    END AS lineage_kwh,
    generation IS NULL AS in_loop
FROM links LEFT JOIN ends USING (site, station_id) LEFT JOIN energy USING (site, station_id)
