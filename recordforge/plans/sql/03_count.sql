-- Rows per status, NULL being one group.
SELECT Status, COUNT(*) AS n
FROM {previous}
GROUP BY Status
