"""Reference SQL (DuckDB dialect) that states what the jobs return.

Each statement reads the tables registered as views under their own names
(``entity_extract``, ``value_map``, ``target_entities``, ...) and is an
independent second statement of one job's result; the tests run it in DuckDB
and compare it with the Spark job.  The statements share the common table
expressions below: trimmed rows, parsed dates, lookups, cleaned rows, groups
and survivors.
"""

from __future__ import annotations

# The 13 text fields of the extract, in file order.
FIELDS = (
    "EntityID", "EntityName", "EntityType", "RegistrationNumber", "IncorporationDate", "Country",
    "CountryCode", "State", "StateCode", "Status", "Industry", "ContactEmail", "LastUpdate",
)
# English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# Date formats tried in order, written as (separator, parts); y4 is four digits, y2 two.
MONTH_FIRST = (
    ("-", ("y4", "m", "d")), ("/", ("m", "d", "y2")), ("/", ("m", "d", "y4")), ("/", ("d", "m", "y2")),
    ("/", ("d", "m", "y4")), ("-", ("m", "d", "y2")), ("-", ("m", "d", "y4")), ("-", ("d", "mon", "y2")),
    ("-", ("d", "mon", "y4")),
)
DAY_FIRST = (
    ("-", ("y4", "m", "d")), ("/", ("d", "m", "y2")), ("/", ("m", "d", "y2")), ("/", ("d", "m", "y4")),
    ("/", ("m", "d", "y4")), ("-", ("m", "d", "y2")), ("-", ("m", "d", "y4")), ("-", ("d", "mon", "y2")),
    ("-", ("d", "mon", "y4")),
)
LAST_UPDATE = (("/", ("m", "d", "y2")), ("/", ("m", "d", "y4")), ("-", ("y4", "m", "d")))

_PART_RE = {"y4": "([0-9]{4})", "y2": "([0-9]{2})", "m": "([0-9]{1,2})", "d": "([0-9]{1,2})",
            "mon": "(" + "|".join(MONTHS) + ")"}


def _one_format(x: str, sep: str, parts: tuple[str, ...]) -> str:
    pattern = "^" + sep.join(_PART_RE[p] for p in parts) + "$"
    got = {p: f"regexp_extract({x}, '{pattern}', {i + 1})" for i, p in enumerate(parts)}
    if "y4" in got:
        year = f"TRY_CAST({got['y4']} AS INTEGER)"
    else:
        v = f"TRY_CAST({got['y2']} AS INTEGER)"
        year = f"(CASE WHEN {v} >= 50 THEN 1900 + {v} ELSE 2000 + {v} END)"
    month = (
        f"list_position([{', '.join(repr(m) for m in MONTHS)}], {got['mon']})"
        if "mon" in got
        else f"TRY_CAST({got['m']} AS INTEGER)"
    )
    day = f"TRY_CAST({got['d']} AS INTEGER)"
    text = f"format('{{:04d}}-{{:02d}}-{{:02d}}', {year}, {month}, {day})"
    return (
        f"CASE WHEN regexp_full_match({x}, '{pattern[1:-1]}') AND {year} >= 1 THEN TRY_CAST({text} AS DATE) END"
    )


def date_expr(x: str, formats) -> str:
    return "COALESCE(" + ", ".join(_one_format(x, s, p) for s, p in formats) + ")"


def _trimmed_cte() -> str:
    cols = ",\n    ".join(f"NULLIF(trim({c}, ' '), '') AS {c}" for c in FIELDS)
    return f"""trimmed AS (
  SELECT
    {cols},
    source_file, source_line, timezone('UTC', received_at) AS received_at
  FROM entity_extract
)"""


def _lookup(field: str) -> str:
    return f"(SELECT upper(alias) AS k, canonical AS v FROM value_map WHERE field = '{field}')"


def _text_cols(except_cols=()) -> str:
    return ", ".join(c for c in FIELDS if c not in except_cols)


EMAIL = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
SCORE_FIELDS = ("EntityName", "EntityType", "RegistrationNumber", "IncorporationDate", "CountryCode",
                "StateCode", "Status", "Industry", "ContactEmail", "LastUpdate")


def _cleaned_ctes(incorporation=MONTH_FIRST) -> str:
    inc, upd = date_expr("IncorporationDate", incorporation), date_expr("LastUpdate", LAST_UPDATE)
    dated_cols = ", ".join(
        inc + " AS IncorporationDate" if c == "IncorporationDate" else upd + " AS LastUpdate" if c == "LastUpdate" else c
        for c in FIELDS
    )
    return f"""{_trimmed_cte()},
dated AS (
  SELECT {dated_cols}, source_file, source_line, received_at FROM trimmed
),
country AS (
  SELECT t.* EXCLUDE (CountryCode), CASE WHEN l.k IS NOT NULL THEN l.v ELSE t.CountryCode END AS CountryCode
  FROM dated t LEFT JOIN {_lookup('country')} l ON upper(t.Country) = l.k
),
state AS (
  SELECT t.* EXCLUDE (StateCode), CASE WHEN l.k IS NOT NULL THEN l.v ELSE t.StateCode END AS StateCode
  FROM country t LEFT JOIN {_lookup('state')} l ON upper(t.State) = l.k
),
status AS (
  SELECT t.* EXCLUDE (Status), CASE WHEN l.k IS NOT NULL THEN l.v ELSE t.Status END AS Status
  FROM state t LEFT JOIN {_lookup('status')} l ON upper(t.Status) = l.k
),
industry AS (
  SELECT t.* EXCLUDE (Industry), CASE WHEN l.k IS NOT NULL THEN l.v ELSE t.Industry END AS Industry
  FROM status t LEFT JOIN {_lookup('industry')} l ON upper(t.Industry) = l.k
),
cleaned AS (
  SELECT {_text_cols(('ContactEmail',))},
    CASE WHEN regexp_full_match(lower(trim(ContactEmail, ' ')), '{EMAIL}') THEN lower(trim(ContactEmail, ' ')) END
      AS ContactEmail,
    source_file, source_line, received_at
  FROM industry
)"""


def _ordered_cleaned() -> str:
    return f"SELECT {', '.join(FIELDS)}, source_file, source_line, received_at FROM cleaned"


def _scored_ctes(incorporation=MONTH_FIRST) -> str:
    terms = " + ".join(
        f"CAST(({c} IS NOT NULL AND {c} <> '') AS INTEGER)" if c not in ("IncorporationDate", "LastUpdate")
        else f"CAST(({c} IS NOT NULL) AS INTEGER)"
        for c in SCORE_FIELDS
    )
    return f"""{_cleaned_ctes(incorporation)},
scored AS (
  SELECT c.*, {terms} AS completeness_score, COALESCE(length(EntityName), 0) AS name_length,
    CASE WHEN RegistrationNumber IS NOT NULL THEN 'registration'
         WHEN EntityName IS NOT NULL THEN 'name' END AS key_kind,
    COALESCE(RegistrationNumber, EntityName) AS key_value
  FROM ({_ordered_cleaned()}) c
)"""


SURVIVOR_ORDER = (
    "completeness_score DESC, LastUpdate DESC NULLS LAST, name_length DESC, EntityID ASC NULLS LAST, "
    "source_file ASC NULLS LAST, source_line ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in FIELDS)
)
OUT = ", ".join(FIELDS) + ", source_file, source_line, received_at"


def _dedup_ctes(incorporation=MONTH_FIRST) -> str:
    return f"""{_scored_ctes(incorporation)},
s_keyed AS (SELECT * FROM scored WHERE key_kind IS NOT NULL),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY key_kind, key_value ORDER BY {SURVIVOR_ORDER}) AS rn FROM s_keyed s
),
dedup AS (
  SELECT {OUT} FROM ranked WHERE rn = 1
  UNION ALL
  SELECT {OUT} FROM scored WHERE key_kind IS NULL
)"""


#: The longest text each field may hold.
LIMITS = {
    "EntityName": 150, "EntityType": 30, "RegistrationNumber": 50, "CountryCode": 3,
    "StateCode": 50, "Status": 30, "Industry": 100, "ContactEmail": 100,
}
#: Each rule's flag and the label that its failure gives a row.
LABELS = {
    "valid_required_fields": "Missing required fields",
    "valid_entity_type": "Invalid entity type",
    "valid_status": "Invalid status value",
    "valid_field_lengths": "Field length exceeded",
}


def _flag_cols() -> str:
    filled = " AND ".join(f"coalesce(trim({c}, ' '), '') <> ''" for c in ("EntityName", "EntityType"))
    too_long = " + ".join(f"CAST(ifnull(length({c}) > {n}, false) AS INTEGER)" for c, n in LIMITS.items() if c != "EntityName")
    # A missing name has no known length, so it leaves the flag unknown unless another field is too long.
    lengths = f"CASE WHEN {too_long} > 0 THEN false ELSE length(EntityName) <= {LIMITS['EntityName']} END"
    return f"""
    ({filled}) AS valid_required_fields,
    EntityType IN ('Company', 'Partnership', 'Trust', 'Nonprofit') AS valid_entity_type,
    coalesce(Status IN ('Active', 'Inactive', 'Pending'), true) AS valid_status,
    {lengths} AS valid_field_lengths"""


def _flagged_ctes(incorporation=MONTH_FIRST) -> str:
    return f"""{_dedup_ctes(incorporation)},
flags AS (SELECT d.*, {_flag_cols()} FROM dedup d),
flagged AS (
  SELECT f.*, (COALESCE(valid_required_fields, false) AND COALESCE(valid_entity_type, false)
    AND COALESCE(valid_status, false) AND COALESCE(length(EntityName) <= 150, false)) AS is_valid
  FROM flags f
)"""


TARGET = (
    "EntityName AS entity_name, EntityType AS entity_type, RegistrationNumber AS registration_number, "
    "IncorporationDate AS incorporation_date, CountryCode AS country_code, StateCode AS state_code, "
    "Status AS status, Industry AS industry, ContactEmail AS contact_email, LastUpdate AS last_update"
)
TARGET_COLS = ("entity_name, entity_type, registration_number, incorporation_date, country_code, "
               "state_code, status, industry, contact_email, last_update")
REASONS = "array_to_string([" + ", ".join(f"if({flag}, NULL, if({flag} IS NULL, NULL, '{label}'))" for flag, label in LABELS.items()) + "], '; ')"
PROFILE = ("EntityName", "IncorporationDate", "CountryCode", "StateCode", "Status", "Industry", "ContactEmail")


def _profile(source: str, stage: str) -> str:
    parts = [f"SELECT '{stage}' AS stage, 'total_count' AS metric, count(*) AS value FROM {source}"]
    parts += [f"SELECT '{stage}', '{c}', count({c}) FROM {source}" for c in PROFILE]
    return " UNION ALL ".join(parts)


def _w(ctes: str, body: str, more: str = "") -> str:
    """WITH the shared expressions (and ``more``, extra ones), then the body."""
    return f"WITH {ctes}{',' + chr(10) + more if more else ''}\n{body}\n"


def _raw_profile() -> str:
    return _profile("entity_extract", "raw")


def _valid_profile() -> str:
    return _profile("(SELECT * FROM flagged WHERE is_valid)", "valid")


def reference_sql() -> dict[str, str]:
    """Statement per job name."""
    q: dict[str, str] = {}
    T = _trimmed_cte()
    q["trim_to_null"] = _w(T, "SELECT * FROM trimmed")
    inc, upd = date_expr("IncorporationDate", MONTH_FIRST), date_expr("LastUpdate", LAST_UPDATE)
    q["parse_dates"] = _w(
        T,
        "SELECT " + ", ".join(
            inc + " AS IncorporationDate" if c == "IncorporationDate" else upd + " AS LastUpdate" if c == "LastUpdate" else c
            for c in FIELDS
        ) + ", source_file, source_line, received_at FROM trimmed",
    )
    q["resolve_ambiguous_dates"] = _w(
        T,
        f"SELECT source_file, source_line, EntityID, IncorporationDate AS incorporation_text, {inc} AS month_first, "
        f"{date_expr('IncorporationDate', DAY_FIRST)} AS day_first FROM trimmed",
    )
    for name, field, src, tgt in (
        ("standardize_country", "country", "Country", "CountryCode"),
        ("standardize_state", "state", "State", "StateCode"),
        ("standardize_status", "status", "Status", "Status"),
        ("standardize_industry", "industry", "Industry", "Industry"),
    ):
        cols = ", ".join(
            f"CASE WHEN l.k IS NOT NULL THEN l.v ELSE t.{c} END AS {c}" if c == tgt else f"t.{c}" for c in FIELDS
        )
        q[name] = _w(
            T,
            f"SELECT {cols}, t.source_file, t.source_line, t.received_at FROM trimmed t "
            f"LEFT JOIN {_lookup(field)} l ON upper(t.{src}) = l.k",
        )
    mv = []
    for field, src, tgt in (("country", "Country", "CountryCode"), ("state", "State", "StateCode"),
                            ("status", "Status", "Status"), ("industry", "Industry", "Industry")):
        mv.append(
            f"SELECT t.source_file, t.source_line, t.EntityID, '{field}' AS field, t.{src} AS source_value, "
            f"t.{tgt} AS before_value, CASE WHEN l.k IS NOT NULL THEN l.v ELSE t.{tgt} END AS after_value, "
            f"(l.k IS NOT NULL) AS hit FROM trimmed t LEFT JOIN {_lookup(field)} l ON upper(t.{src}) = l.k"
        )
    q["map_values"] = _w(T, " UNION ALL ".join(mv))
    q["map_values_coalesced"] = _w(
        T,
        "SELECT t.source_file, t.source_line, t.EntityID, t.Country, t.CountryCode, "
        "CASE WHEN l.k IS NOT NULL THEN l.v ELSE upper(COALESCE(t.CountryCode, t.Country)) END AS country_resolved "
        f"FROM trimmed t LEFT JOIN {_lookup('country')} l ON upper(COALESCE(t.CountryCode, t.Country)) = l.k",
    )
    q["clean_email"] = _w(
        T,
        "SELECT " + ", ".join(
            f"CASE WHEN regexp_full_match(lower(trim(ContactEmail, ' ')), '{EMAIL}') "
            "THEN lower(trim(ContactEmail, ' ')) END AS ContactEmail" if c == "ContactEmail" else c
            for c in FIELDS
        ) + ", source_file, source_line, received_at FROM trimmed",
    )
    C = _cleaned_ctes()
    q["clean"] = _w(C, _ordered_cleaned())
    q["format_dates"] = _w(
        C,
        "SELECT " + ", ".join(
            f"strftime({c}, '%Y-%m-%d') AS {c}" if c in ("IncorporationDate", "LastUpdate") else c for c in FIELDS
        ) + ", source_file, source_line, received_at FROM cleaned",
    )
    S = _scored_ctes()
    q["completeness_score"] = _w(
        S, "SELECT source_file, source_line, EntityID, completeness_score, name_length FROM scored"
    )
    for name, part, where in (
        ("dedup_exact", "RegistrationNumber, EntityName", "RegistrationNumber IS NOT NULL AND EntityName IS NOT NULL"),
        ("dedup_by_key", "RegistrationNumber", "RegistrationNumber IS NOT NULL"),
        ("dedup_by_fallback_key", "EntityName", "RegistrationNumber IS NULL AND EntityName IS NOT NULL"),
    ):
        q[name] = _w(
            S,
            f"SELECT {OUT} FROM (SELECT s.*, row_number() OVER (PARTITION BY {part} ORDER BY {SURVIVOR_ORDER}) AS rn "
            f"FROM scored s WHERE {where}) WHERE rn = 1",
        )
    q["dedup_keep_keyless"] = _w(S, f"SELECT {OUT} FROM scored WHERE key_kind IS NULL")
    Dd = _dedup_ctes()
    q["deduplicate"] = _w(Dd, "SELECT * FROM dedup")
    q["select_survivors"] = _w(
        Dd,
        f"SELECT {OUT} FROM scored WHERE EntityID IN (SELECT EntityID FROM dedup WHERE EntityID IS NOT NULL)",
    )
    q["dedup_keep_last"] = _w(
        S,
        f"SELECT {OUT} FROM (SELECT s.*, row_number() OVER (PARTITION BY key_kind, key_value ORDER BY received_at DESC "
        f"NULLS LAST, source_file DESC NULLS LAST, source_line DESC NULLS LAST) AS rn FROM scored s "
        f"WHERE key_kind IS NOT NULL) WHERE rn = 1 UNION ALL SELECT {OUT} FROM scored WHERE key_kind IS NULL",
    )
    q["dedup_flagged"] = _w(
        S,
        "SELECT source_file, source_line, EntityID, key_kind, key_value, "
        "CAST(CASE WHEN key_kind IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY key_kind, key_value "
        f"ORDER BY {SURVIVOR_ORDER}) END AS INTEGER) AS group_rank, "
        "(key_kind IS NULL OR row_number() OVER (PARTITION BY key_kind, key_value "
        f"ORDER BY {SURVIVOR_ORDER}) = 1) AS is_survivor FROM scored",
    )
    q["sort_by_id"] = _w(
        Dd,
        "SELECT d.*, row_number() OVER (ORDER BY EntityID ASC NULLS LAST, source_file ASC NULLS LAST, "
        "source_line ASC NULLS LAST) AS position FROM dedup d",
    )
    q["dedup_summary"] = _w(
        Dd,
        "SELECT (SELECT count(*) FROM cleaned) AS rows_in, (SELECT count(*) FROM dedup) AS rows_out, "
        "(SELECT count(*) FROM cleaned) - (SELECT count(*) FROM dedup) AS duplicates_removed, "
        "COALESCE(CAST(100 AS DOUBLE) * ((SELECT count(*) FROM cleaned) - (SELECT count(*) FROM dedup)) / "
        "NULLIF((SELECT count(*) FROM cleaned), 0), CAST(0 AS DOUBLE)) AS duplicate_pct",
    )
    q["dedup_by_tier_summary"] = _w(
        Dd,
        "SELECT k.key_kind, COALESCE(i.n, 0) AS rows_in, COALESCE(o.n, 0) AS rows_out, "
        "COALESCE(i.n, 0) - COALESCE(o.n, 0) AS removed FROM (VALUES ('registration'), ('name'), ('none')) k(key_kind) "
        "LEFT JOIN (SELECT COALESCE(key_kind, 'none') AS key_kind, count(*) AS n FROM scored GROUP BY 1) i "
        "USING (key_kind) LEFT JOIN (SELECT CASE WHEN RegistrationNumber IS NOT NULL THEN 'registration' "
        "WHEN EntityName IS NOT NULL THEN 'name' ELSE 'none' END AS key_kind, count(*) AS n FROM dedup GROUP BY 1) o "
        "USING (key_kind)",
    )
    rule_cols = {
        "rule_required": "valid_required_fields",
        "rule_allowed_values": "valid_entity_type",
        "rule_allowed_or_null": "valid_status",
        "rule_max_lengths": "valid_field_lengths",
    }
    for name, flag in rule_cols.items():
        q[name] = _w(C, f"SELECT source_file, source_line, EntityID, {flag} FROM (SELECT c.*, {_flag_cols()} FROM cleaned c)")
    q["rule_state_needs_country"] = _w(
        C, "SELECT source_file, source_line, EntityID, (StateCode IS NULL OR CountryCode IS NOT NULL) "
        "AS valid_country_state FROM cleaned"
    )
    Fl = _flagged_ctes()
    q["validation_flags"] = _w(Fl, "SELECT * FROM flagged")
    q["split_valid"] = _w(
        Fl, f"SELECT {OUT}, CASE WHEN is_valid THEN 'valid' ELSE 'quarantined' END AS side FROM flagged"
    )
    q["strict_length_validation"] = _w(
        Fl,
        "SELECT source_file, source_line, EntityID, is_valid, "
        "(is_valid AND COALESCE(valid_field_lengths, false)) AS is_valid_strict FROM flagged",
    )
    quarantine_cols = ", ".join(
        f"strftime({c}, '%Y-%m-%d') AS {c}" if c in ("IncorporationDate", "LastUpdate") else c
        for c in FIELDS if c not in ("Country", "State")
    )
    q["quarantine_reasons"] = _w(
        Fl, f"SELECT {quarantine_cols}, {REASONS} AS rejection_reasons FROM flagged WHERE NOT is_valid"
    )
    q["map_to_target"] = _w(Fl, f"SELECT {TARGET} FROM flagged WHERE is_valid")
    q["select_final"] = _w(Fl, f"SELECT {TARGET} FROM flagged WHERE is_valid AND EntityName IS NOT NULL")
    q["entity_batch_load"] = q["map_to_target"]
    q["rejection_stats"] = _w(
        Fl,
        "SELECT count(*) AS total_records, count(*) FILTER (WHERE is_valid) AS valid_count, "
        "count(*) FILTER (WHERE NOT is_valid) AS invalid_count, "
        "count(*) FILTER (WHERE NOT valid_required_fields) AS missing_required_count, "
        "count(*) FILTER (WHERE NOT valid_entity_type) AS invalid_entity_type_count, "
        "count(*) FILTER (WHERE NOT valid_status) AS invalid_status_count, "
        "count(*) FILTER (WHERE NOT valid_field_lengths) AS field_length_exceeded_count FROM flagged",
    )
    q["rejection_breakdown"] = _w(
        Fl,
        "SELECT reason, count(*) AS rejected_rows FROM ("
        "SELECT 'Missing required fields' AS reason FROM flagged WHERE NOT is_valid AND NOT valid_required_fields "
        "UNION ALL SELECT 'Invalid entity type' FROM flagged WHERE NOT is_valid AND NOT valid_entity_type "
        "UNION ALL SELECT 'Invalid status value' FROM flagged WHERE NOT is_valid AND NOT valid_status "
        "UNION ALL SELECT 'Field length exceeded' FROM flagged WHERE NOT is_valid AND NOT valid_field_lengths"
        ") GROUP BY reason",
    )
    q["profile_non_null"] = _w(Fl, _raw_profile() + " UNION ALL " + _valid_profile())
    q["before_after"] = _w(
        Fl,
        f"SELECT b.metric, b.value AS before, a.value AS after, a.value - b.value AS change, "
        f"COALESCE(CAST(100 AS DOUBLE) * (a.value - b.value) / NULLIF(b.value, 0), CAST(0 AS DOUBLE)) AS pct_change "
        f"FROM ({_raw_profile()}) b JOIN ({_valid_profile()}) a USING (metric)",
    )
    q["run_summary"] = _w(
        Fl,
        "SELECT (SELECT count(*) FROM entity_extract) AS total_records, "
        "(SELECT count(*) FROM entity_extract) - (SELECT count(*) FROM flagged) AS duplicate_records, "
        "(SELECT count(*) FROM flagged WHERE NOT is_valid) AS rejected_records, "
        "(SELECT count(*) FROM flagged WHERE is_valid) AS valid_records, "
        "COALESCE(CAST(100 AS DOUBLE) * (SELECT count(*) FROM flagged WHERE is_valid) / "
        "NULLIF((SELECT count(*) FROM entity_extract), 0), CAST(0 AS DOUBLE)) AS success_rate",
    )
    q["per_file_summary"] = _w(
        Fl,
        "SELECT r.source_file, r.n AS raw_rows, r.n - COALESCE(o.q, 0) - COALESCE(o.l, 0) AS duplicate_rows, "
        "COALESCE(o.q, 0) AS quarantined_rows, COALESCE(o.l, 0) AS loaded_rows "
        "FROM (SELECT source_file, count(*) AS n FROM entity_extract GROUP BY 1) r LEFT JOIN "
        "(SELECT source_file, count(*) FILTER (WHERE NOT is_valid) AS q, count(*) FILTER (WHERE is_valid) AS l "
        "FROM flagged GROUP BY 1) o USING (source_file)",
    )
    q["profile_missing"] = (
        "SELECT * FROM ("
        + " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL"
            + (" OR " + c + " = ''" if c not in ("source_line", "received_at") else "")
            + ") AS missing_count FROM entity_extract"
            for c in (*FIELDS, "source_file", "source_line", "received_at")
        )
        + ")\n"
    )
    q["cast_to_target"] = _w(
        T,
        "SELECT CASE WHEN regexp_full_match(EntityID, '[+-]?[0-9]+') THEN TRY_CAST(EntityID AS BIGINT) END AS entity_id, "
        "EntityName AS entity_name, EntityType AS entity_type, RegistrationNumber AS registration_number, "
        f"{date_expr('IncorporationDate', (('-', ('y4', 'm', 'd')),))} AS incorporation_date, "
        "CountryCode AS country_code, StateCode AS state_code, Status AS status, Industry AS industry, "
        f"ContactEmail AS contact_email, {date_expr('LastUpdate', (('-', ('y4', 'm', 'd')),))} AS last_update "
        "FROM trimmed",
    )
    q["duplicate_keys"] = (
        "SELECT registration_number, count(*) AS row_count FROM target_entities "
        "WHERE registration_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1\n"
    )
    q["registry_duplicate_loads"] = (
        "SELECT entity_id, kept_entity_id FROM (SELECT entity_id, min(entity_id) OVER (PARTITION BY "
        f"{TARGET_COLS}) AS kept_entity_id FROM target_entities) WHERE entity_id <> kept_entity_id\n"
    )
    batch = f"(SELECT {TARGET} FROM flagged WHERE is_valid)"
    q["preload_integrity"] = _w(
        Fl,
        f"""SELECT count(*) AS total_rows,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM u WHERE registration_number IS NOT NULL
     GROUP BY registration_number HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) FILTER (WHERE entity_name IS NULL OR entity_type IS NULL) AS null_required_rows,
  count(*) FILTER (WHERE length(entity_name) > 150 OR length(entity_type) > 30 OR length(registration_number) > 50
    OR length(country_code) > 3 OR length(state_code) > 50 OR length(status) > 30 OR length(industry) > 100
    OR length(contact_email) > 100) AS overlong_rows
FROM u""",
        f"u AS (SELECT {TARGET_COLS} FROM target_entities UNION ALL SELECT * FROM {batch})",
    )
    key = ("CASE WHEN registration_number IS NOT NULL THEN 'registration' WHEN entity_name IS NOT NULL THEN 'name' END")
    q["change_detection"] = _w(
        Fl,
        f"""SELECT b.*, CASE
  WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.kk = ({key.replace('registration_number', 'b.registration_number').replace('entity_name', 'b.entity_name')})
                   AND r.kv = COALESCE(b.registration_number, b.entity_name)) THEN 'new'
  WHEN EXISTS (SELECT 1 FROM r WHERE r.kk = ({key.replace('registration_number', 'b.registration_number').replace('entity_name', 'b.entity_name')})
                AND r.kv = COALESCE(b.registration_number, b.entity_name)
                AND {' AND '.join(f'r.{c.strip()} IS NOT DISTINCT FROM b.{c.strip()}' for c in TARGET_COLS.split(','))})
    THEN 'unchanged'
  ELSE 'changed' END AS change_kind
FROM b""",
        f"b AS (SELECT {TARGET} FROM flagged WHERE is_valid),\n"
        f"r AS (SELECT {key} AS kk, COALESCE(registration_number, entity_name) AS kv, * FROM target_entities)",
    )
    q["cross_file_duplicates"] = _w(
        C,
        "SELECT RegistrationNumber, count(DISTINCT source_file) AS files, count(*) AS rows FROM cleaned "
        "WHERE RegistrationNumber IS NOT NULL GROUP BY 1 HAVING count(DISTINCT source_file) >= 2",
    )
    q["hot_key_report"] = _w(
        C,
        "SELECT RegistrationNumber, count(*) AS rows, count(*) / (SELECT count(*) FROM cleaned) AS share "
        "FROM cleaned WHERE RegistrationNumber IS NOT NULL GROUP BY 1 "
        "HAVING count(*) > 0.01 * (SELECT count(*) FROM cleaned)",
    )
    tv = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM entity_extract WHERE {c} IS NOT NULL GROUP BY 2"
        for c in FIELDS
    )
    q["top_values"] = (
        "SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY column_name ORDER BY rows DESC, value ASC) AS rank FROM ({tv})) WHERE rank <= 5\n"
    )
    q["late_rows"] = (
        "SELECT a.source_file, a.source_line, a.EntityID, timezone('UTC', a.received_at) AS received_at, "
        "CAST(floor((epoch_us(a.received_at) - epoch_us(m.later_min)) / 1000000) AS BIGINT) AS delay_seconds "
        "FROM entity_extract a JOIN LATERAL (SELECT min(b.received_at) AS later_min FROM entity_extract b "
        "WHERE b.source_file = a.source_file AND b.source_line > a.source_line) m ON true "
        "WHERE m.later_min < a.received_at\n"
    )
    um = []
    for field, src in (("country", "Country"), ("state", "State"), ("status", "Status"), ("industry", "Industry")):
        um.append(
            f"SELECT '{field}' AS field, {src} AS value, count(*) AS rows FROM trimmed WHERE {src} IS NOT NULL "
            f"AND upper({src}) NOT IN (SELECT upper(alias) FROM value_map WHERE field = '{field}') GROUP BY 2"
        )
    q["unmapped_values"] = _w(T, " UNION ALL ".join(um))
    q["unparsed_dates"] = _w(
        T,
        f"SELECT 'IncorporationDate' AS field, IncorporationDate AS value, count(*) AS rows FROM trimmed "
        f"WHERE IncorporationDate IS NOT NULL AND {inc} IS NULL GROUP BY 2 UNION ALL "
        f"SELECT 'LastUpdate', LastUpdate, count(*) FROM trimmed WHERE LastUpdate IS NOT NULL AND {upd} IS NULL GROUP BY 2",
    )
    q["check_extract"] = (
        "SELECT 'has_rows' AS \"check\", (SELECT count(*) FROM entity_extract) > 0 AS passed UNION ALL "
        "SELECT 'has_columns', (SELECT count(*) FROM (SELECT " + ", ".join(FIELDS) + " FROM entity_extract LIMIT 1)) >= 0\n"
    )
    q["sql_step"] = "SELECT Status, count(*) AS n FROM entity_extract WHERE CountryCode = 'US' GROUP BY Status\n"
    q["sql_chain"] = _w(
        T,
        f"SELECT CASE WHEN l.k IS NOT NULL THEN l.v ELSE t.Status END AS Status, count(*) AS n FROM trimmed t "
        f"LEFT JOIN {_lookup('status')} l ON upper(t.Status) = l.k GROUP BY 1",
    )
    null_handling = (
        "counts AS (SELECT "
        + " + ".join(
            f"count(*) FILTER (WHERE e.{c} IS NOT NULL AND NULLIF(trim(e.{c}, ' '), '') IS NULL)" for c in FIELDS
        )
        + " AS null_handling FROM entity_extract e)"
    )
    q["fix_counts"] = _w(
        C,
        "SELECT 'null_handling' AS metric, null_handling AS value FROM counts UNION ALL "
        f"SELECT 'date_format_fixes', (SELECT count(*) FILTER (WHERE IncorporationDate IS NOT NULL AND "
        f"strftime({inc}, '%Y-%m-%d') IS DISTINCT FROM IncorporationDate) + count(*) FILTER (WHERE LastUpdate IS NOT "
        f"NULL AND strftime({upd}, '%Y-%m-%d') IS DISTINCT FROM LastUpdate) FROM trimmed) UNION ALL "
        "SELECT 'countrycode_standardizations', (SELECT count(*) FROM dated d LEFT JOIN "
        f"{_lookup('country')} l ON upper(d.Country) = l.k WHERE l.k IS NOT NULL AND l.v IS DISTINCT FROM d.CountryCode) "
        "UNION ALL SELECT 'statecode_standardizations', (SELECT count(*) FROM country d LEFT JOIN "
        f"{_lookup('state')} l ON upper(d.State) = l.k WHERE l.k IS NOT NULL AND l.v IS DISTINCT FROM d.StateCode) "
        "UNION ALL SELECT 'status_standardizations', (SELECT count(*) FROM state d LEFT JOIN "
        f"{_lookup('status')} l ON upper(d.Status) = l.k WHERE l.k IS NOT NULL AND l.v IS DISTINCT FROM d.Status) "
        "UNION ALL SELECT 'industry_standardizations', (SELECT count(*) FROM status d LEFT JOIN "
        f"{_lookup('industry')} l ON upper(d.Industry) = l.k WHERE l.k IS NOT NULL AND l.v IS DISTINCT FROM d.Industry)",
        null_handling,
    )
    usage = []
    for field, fmts, names in (
        ("IncorporationDate", MONTH_FIRST, ("yyyy-M-d", "M/d/yy", "M/d/yyyy", "d/M/yy", "d/M/yyyy", "M-d-yy",
                                            "M-d-yyyy", "d-MMM-yy", "d-MMM-yyyy")),
        ("LastUpdate", LAST_UPDATE, ("M/d/yy", "M/d/yyyy", "yyyy-M-d")),
    ):
        pos = "COALESCE(" + ", ".join(
            f"CASE WHEN {date_expr(field, (f,))} IS NOT NULL THEN {i + 1} END" for i, f in enumerate(fmts)
        ) + ", 0)"
        label = "CASE pos " + " ".join(f"WHEN {i + 1} THEN '{n}'" for i, n in enumerate(names)) + " ELSE 'unparsed' END"
        usage.append(
            f"SELECT '{field}' AS field, CAST(pos AS INTEGER) AS position, {label} AS format, count(*) AS rows "
            f"FROM (SELECT {pos} AS pos FROM trimmed WHERE {field} IS NOT NULL) GROUP BY pos"
        )
    q["date_format_usage"] = _w(T, " UNION ALL ".join(usage))
    q["quarantine_by_rule_and_file"] = _w(
        Fl,
        "SELECT source_file, reason, count(*) AS rejected_rows FROM ("
        "SELECT source_file, 'Missing required fields' AS reason FROM flagged WHERE NOT is_valid AND NOT valid_required_fields "
        "UNION ALL SELECT source_file, 'Invalid entity type' FROM flagged WHERE NOT is_valid AND NOT valid_entity_type "
        "UNION ALL SELECT source_file, 'Invalid status value' FROM flagged WHERE NOT is_valid AND NOT valid_status "
        "UNION ALL SELECT source_file, 'Field length exceeded' FROM flagged WHERE NOT is_valid AND NOT valid_field_lengths"
        ") GROUP BY source_file, reason",
    )
    return q
