-- uses: power_instants
WITH marks AS (
    SELECT
        session_uid,
        unnest(generate_series(time_bucket(INTERVAL 15 MINUTES, min(reading_ts)), max(reading_ts), INTERVAL 15 MINUTES))
            AS mark_ts
    FROM power_instants
    GROUP BY session_uid
), latest AS (
    SELECT m.session_uid, mark_ts, site, power_kw, epoch(mark_ts - reading_ts)::BIGINT AS age_s
    FROM marks AS m ASOF JOIN power_instants AS p ON m.session_uid = p.session_uid AND mark_ts >= reading_ts
)
SELECT * FROM latest WHERE age_s <= 1800
