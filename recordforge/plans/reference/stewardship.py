"""Reference SQL (DuckDB dialect) of the steward jobs, over the same shared expressions."""

from __future__ import annotations

from recordforge.plans.reference import (
    FIELDS,
    SCORE_FIELDS,
    SURVIVOR_ORDER,
    TARGET,
    TARGET_COLS,
    _flag_cols,
    _flagged_ctes,
    _scored_ctes,
    _w,
)

TARGET_LIST = TARGET_COLS.replace(" ", "").split(",")
VERDICT = (
    "(COALESCE(valid_required_fields, false) AND COALESCE(valid_entity_type, false) "
    "AND COALESCE(valid_status, false) AND COALESCE(length(EntityName) <= 150, false))"
)
#: A name as its upper-case letters, marks and digits, with one space for anything else.
NORMAL_NAME = r"trim(regexp_replace(upper(replace({}, 'ß', 'SS')), '[^\p{{L}}\p{{M}}\p{{Nd}}]+', ' ', 'g'), ' ')"


def _golden() -> str:
    firsts = ", ".join(
        f"first({c} ORDER BY {SURVIVOR_ORDER}) FILTER ({c} IS NOT NULL{'' if c in ('IncorporationDate', 'LastUpdate') else f' AND {c} <> ' + repr('')}) AS {c}"
        for c in SCORE_FIELDS
    )
    filled = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in SCORE_FIELDS)
    return _w(
        _scored_ctes(),
        f"SELECT {TARGET}, group_rows, CAST({filled} - score AS INTEGER) AS filled_fields FROM judged WHERE {VERDICT}",
        f"""numbered AS (SELECT *, CASE WHEN key_kind IS NULL THEN row_number() OVER () END AS solo FROM scored),
golden AS (
  SELECT {firsts}, count(*) AS group_rows, max(completeness_score) AS score
  FROM numbered GROUP BY key_kind, key_value, solo
),
judged AS (SELECT g.*, {_flag_cols()} FROM golden g)""",
    )


def _reloaded() -> str:
    corrected = _flag_cols()
    return _w(
        _flagged_ctes(),
        f"SELECT {TARGET} FROM judged WHERE {VERDICT}",
        f"""corrected AS (
  SELECT * REPLACE (
    CASE WHEN upper(EntityType) IN ('COMPANY', 'LLC', 'CORPORATION') THEN 'Company' ELSE EntityType END AS EntityType,
    CASE WHEN upper(Status) IN ('CLOSED', 'SUSPENDED') THEN 'Inactive' ELSE Status END AS Status)
  FROM (SELECT {', '.join(FIELDS)} FROM flagged WHERE NOT is_valid)
),
judged AS (SELECT c.*, {corrected} FROM corrected c)""",
    )


def _history_ctes() -> str:
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER entity" for c in TARGET_LIST)
    return f"""upserts AS (SELECT source_file, max(received_at) AS moment FROM scored GROUP BY 1),
best AS (
  SELECT s.*, u.moment, row_number() OVER (PARTITION BY u.moment, key_kind, key_value ORDER BY {SURVIVOR_ORDER}) AS rn
  FROM scored s JOIN upserts u USING (source_file) WHERE key_kind IS NOT NULL
),
judged AS (SELECT b.*, {_flag_cols()} FROM best b WHERE rn = 1),
states AS (
  SELECT {TARGET_COLS}, timezone('UTC', created_at) AS moment, 0 AS turn, entity_id AS place FROM target_entities
  UNION ALL SELECT {TARGET}, moment, 1, 0 FROM judged WHERE {VERDICT}
),
keyed AS (
  SELECT *, CASE WHEN registration_number IS NOT NULL THEN 'registration' ELSE 'name' END AS key_kind,
    COALESCE(registration_number, entity_name) AS key_value FROM states
),
single AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY key_kind, key_value, moment ORDER BY turn DESC, place DESC) = 1),
changes AS (
  SELECT * FROM single
  WINDOW entity AS (PARTITION BY key_kind, key_value ORDER BY moment)
  QUALIFY lag(moment) OVER entity IS NULL OR NOT ({same})
),
history AS (
  SELECT key_kind, key_value, {TARGET_COLS}, moment AS valid_from, lead(moment) OVER (PARTITION BY key_kind, key_value ORDER BY moment) AS valid_to
  FROM changes
)"""


def _at_arrival() -> str:
    pairs = [p.split(" AS ") for p in TARGET.split(", ")]
    changed = " + ".join(f"CAST(s.{src} IS NOT NULL AND s.{src} IS DISTINCT FROM h.{dst} AS INTEGER)" for src, dst in pairs)
    return _w(
        _scored_ctes(),
        f"SELECT s.source_file, s.source_line, s.EntityID, s.key_kind, s.key_value, h.valid_from AS version_from, "
        f"CASE WHEN h.valid_from IS NOT NULL THEN {changed} END AS changed_fields FROM scored s LEFT JOIN history h "
        "ON s.key_kind = h.key_kind AND s.key_value = h.key_value AND h.valid_from < s.received_at AND (h.valid_to IS NULL OR h.valid_to >= s.received_at)",
        _history_ctes(),
    )


def _link_candidates() -> str:
    agreeing = " + ".join(f"CAST(COALESCE(b.{c} = r.{c}, false) AS INTEGER)" for c in ("incorporation_date", "country_code", "state_code", "contact_email"))
    return _w(
        _flagged_ctes(),
        f"SELECT b.entity_name, r.entity_id, r.entity_name AS registered_name, r.registration_number, {agreeing} AS agreeing_fields "
        f"FROM fresh b JOIN target_entities r ON {NORMAL_NAME.format('b.entity_name')} = {NORMAL_NAME.format('r.entity_name')} "
        f"WHERE r.registration_number IS NOT NULL AND {NORMAL_NAME.format('b.entity_name')} <> ''",
        f"""fresh AS (
  SELECT {TARGET} FROM flagged WHERE is_valid AND RegistrationNumber IS NULL
    AND EntityName NOT IN (SELECT entity_name FROM target_entities WHERE registration_number IS NULL)
)""",
    )


GOLDEN_RECORDS = _golden()
RELOADED_QUARANTINE = _reloaded()
REGISTRY_HISTORY = _w(_scored_ctes(), "SELECT * FROM history", _history_ctes())
REGISTRY_AT_ARRIVAL = _at_arrival()
LINK_CANDIDATES = _link_candidates()

ALIAS_PROPOSALS = """
WITH named AS (
  SELECT 'country' AS field, upper(NULLIF(trim(Country, ' '), '')) AS alias, NULLIF(trim(CountryCode, ' '), '') AS code FROM entity_extract
  UNION ALL SELECT 'state', upper(NULLIF(trim(State, ' '), '')), NULLIF(trim(StateCode, ' '), '') FROM entity_extract
),
unmapped AS (
  SELECT * FROM named n WHERE alias IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM value_map v WHERE v.field = n.field AND upper(v.alias) = n.alias)
),
best AS (
  SELECT field, alias, upper(code) AS canonical, count(*) AS agreeing_rows FROM unmapped WHERE code IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY field, alias ORDER BY count(*) DESC, upper(code)) = 1
)
SELECT field, alias, canonical, count(*) AS name_rows, any_value(agreeing_rows) AS agreeing_rows,
  count(*) FILTER (WHERE code IS DISTINCT FROM canonical) AS changed_rows
FROM unmapped JOIN best USING (field, alias) GROUP BY field, alias, canonical
"""
