-- The session mart with its rounded measures as whole numbers, for exact sums and means.
-- uses: session_summary
SELECT
    *,
    (energy_kwh * 1000)::HUGEINT AS wh,
    (duration_min * 10)::HUGEINT AS tenths_min,
    (duration_hr * 100)::HUGEINT AS hundredths_hr
FROM session_summary
