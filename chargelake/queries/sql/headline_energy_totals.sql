-- uses: daily_site_energy, solar_hourly_production
SELECT
    coalesce(sum(total_energy_kwh), 0) AS delivered_kwh,
    coalesce(sum(sessions), 0)::BIGINT AS sessions,
    (SELECT coalesce(sum(energy_kwh), 0) / 1000 FROM solar_hourly_production) AS solar_mwh,
    (SELECT count(DISTINCT system_id) FROM solar_hourly_production) AS pv_systems_reporting
FROM daily_site_energy
