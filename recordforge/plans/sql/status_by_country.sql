-- Rows whose raw country code equals :code, counted per status.
SELECT Status, COUNT(*) AS n
FROM {extract}
WHERE CountryCode = :code
GROUP BY Status
