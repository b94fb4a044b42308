-- Map status aliases in place, case-insensitively; unknown values stay.
SELECT
  p.EntityID, p.EntityName, p.EntityType, p.RegistrationNumber, p.IncorporationDate,
  p.Country, p.CountryCode, p.State, p.StateCode,
  CASE WHEN m.alias_key IS NOT NULL THEN m.canonical ELSE p.Status END AS Status,
  p.Industry, p.ContactEmail, p.LastUpdate, p.source_file, p.source_line, p.received_at
FROM {previous} AS p
LEFT JOIN (
  SELECT UPPER(alias) AS alias_key, MIN(canonical) AS canonical
  FROM {value_map}
  WHERE field = :lookup_field
  GROUP BY UPPER(alias)
) AS m
  ON UPPER(p.Status) = m.alias_key
