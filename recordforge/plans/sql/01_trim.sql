-- Trim plain spaces from the 13 text fields; empty results become NULL.
SELECT
  NULLIF(TRIM(EntityID), '') AS EntityID,
  NULLIF(TRIM(EntityName), '') AS EntityName,
  NULLIF(TRIM(EntityType), '') AS EntityType,
  NULLIF(TRIM(RegistrationNumber), '') AS RegistrationNumber,
  NULLIF(TRIM(IncorporationDate), '') AS IncorporationDate,
  NULLIF(TRIM(Country), '') AS Country,
  NULLIF(TRIM(CountryCode), '') AS CountryCode,
  NULLIF(TRIM(State), '') AS State,
  NULLIF(TRIM(StateCode), '') AS StateCode,
  NULLIF(TRIM(Status), '') AS Status,
  NULLIF(TRIM(Industry), '') AS Industry,
  NULLIF(TRIM(ContactEmail), '') AS ContactEmail,
  NULLIF(TRIM(LastUpdate), '') AS LastUpdate,
  source_file,
  source_line,
  received_at
FROM {previous}
