"""Pipeline settings: a frozen dataclass built from a plain settings document.

``PipelineSettings.from_document`` validates every key and every column name
before any data is read, so a typo fails the run up front.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from recordforge import entity
from recordforge.operators.rules import Rule, entity_rules


class SettingsError(ValueError):
    """A settings document names an unknown key, column or value."""


@dataclass(frozen=True)
class PipelineSettings:
    date_priority: str = "month_first"
    incorporation_formats_month_first: tuple[str, ...] = entity.INCORPORATION_FORMATS_MONTH_FIRST
    incorporation_formats_day_first: tuple[str, ...] = entity.INCORPORATION_FORMATS_DAY_FIRST
    last_update_formats: tuple[str, ...] = entity.LAST_UPDATE_FORMATS
    century_start: int = entity.CENTURY_START
    output_date_format: str = entity.OUTPUT_DATE_FORMAT
    lookup_steps: tuple[tuple[str, str, str], ...] = entity.LOOKUP_STEPS
    email_pattern: str = entity.EMAIL_PATTERN
    required_fields: tuple[str, ...] = entity.REQUIRED_FIELDS
    allowed_types: tuple[str, ...] = entity.ALLOWED_TYPES
    allowed_statuses: tuple[str, ...] = entity.ALLOWED_STATUSES
    max_lengths: tuple[tuple[str, int], ...] = entity.MAX_LENGTHS
    blocking_length_fields: tuple[str, ...] = entity.BLOCKING_LENGTH_FIELDS
    strict_lengths: bool = False
    state_needs_country: str | None = None
    keep: str = "most_complete"

    @property
    def incorporation_formats(self) -> tuple[str, ...]:
        if self.date_priority == "day_first":
            return self.incorporation_formats_day_first
        return self.incorporation_formats_month_first

    def date_formats(self) -> dict[str, Sequence[str]]:
        return {"IncorporationDate": self.incorporation_formats, "LastUpdate": self.last_update_formats}

    def rules(self) -> list[Rule]:
        return entity_rules(
            required_fields=self.required_fields,
            allowed_types=self.allowed_types,
            allowed_statuses=self.allowed_statuses,
            limits=self.max_lengths,
            blocking_length_fields=self.blocking_length_fields,
            strict_lengths=self.strict_lengths,
            state_needs_country_rule=self.state_needs_country,
        )

    @classmethod
    def from_document(
        cls,
        doc: Mapping[str, Any],
        columns: Sequence[str] = entity.FIELDS,
        lookup_fields: Sequence[str] = tuple(dict.fromkeys(step[0] for step in entity.LOOKUP_STEPS)),
    ) -> PipelineSettings:
        """Build settings from a nested document; unknown keys or columns raise ``SettingsError``.

        Accepted sections: ``dates`` (priority, formats, century_start,
        output_format), ``lookups`` (list of [field, source, target]),
        ``email`` (pattern), ``validation`` (required_fields, allowed_types,
        allowed_statuses, max_lengths, blocking_length_fields, strict_lengths,
        state_needs_country: report or block)
        and ``deduplication`` (keep).
        """
        known = {
            "dates": {"priority", "incorporation_formats", "last_update_formats", "century_start", "output_format"},
            "lookups": None,
            "email": {"pattern"},
            "validation": {
                "required_fields",
                "allowed_types",
                "allowed_statuses",
                "max_lengths",
                "blocking_length_fields",
                "strict_lengths",
                "state_needs_country",
            },
            "deduplication": {"keep"},
        }
        cols = set(columns)
        for section, body in doc.items():
            if section not in known:
                raise SettingsError(f"unknown settings section: {section!r}")
            allowed = known[section]
            if allowed is not None:
                if not isinstance(body, Mapping):
                    raise SettingsError(f"section {section!r} must be a mapping")
                for k in body:
                    if k not in allowed:
                        raise SettingsError(f"unknown key {section}.{k}")
        out = cls()
        dates = doc.get("dates", {})
        if "priority" in dates:
            if dates["priority"] not in ("month_first", "day_first"):
                raise SettingsError(f"unknown date priority {dates['priority']!r}")
            out = replace(out, date_priority=dates["priority"])
        if "incorporation_formats" in dates:
            fmts = tuple(dates["incorporation_formats"])
            out = replace(out, incorporation_formats_month_first=fmts, incorporation_formats_day_first=fmts)
        if "last_update_formats" in dates:
            out = replace(out, last_update_formats=tuple(dates["last_update_formats"]))
        if "century_start" in dates:
            out = replace(out, century_start=int(dates["century_start"]))
        if "output_format" in dates:
            out = replace(out, output_date_format=str(dates["output_format"]))
        if "lookups" in doc:
            steps = tuple(tuple(s) for s in doc["lookups"])
            for s in steps:
                if len(s) != 3:
                    raise SettingsError(f"a lookup step is [field, source, target], got {s!r}")
                if s[0] not in lookup_fields:
                    raise SettingsError(f"unknown lookup field {s[0]!r}")
                for c in s[1:]:
                    if c not in cols:
                        raise SettingsError(f"lookup names unknown column {c!r}")
            out = replace(out, lookup_steps=steps)
        if "pattern" in doc.get("email", {}):
            out = replace(out, email_pattern=str(doc["email"]["pattern"]))
        val = doc.get("validation", {})
        for key in ("required_fields", "blocking_length_fields"):
            if key in val:
                names = tuple(val[key])
                for c in names:
                    if c not in cols:
                        raise SettingsError(f"{key} names unknown column {c!r}")
                out = replace(out, **{key: names})
        for key in ("allowed_types", "allowed_statuses"):
            if key in val:
                out = replace(out, **{key: tuple(val[key])})
        if "max_lengths" in val:
            lim = val["max_lengths"]
            items = tuple((str(c), int(n)) for c, n in (lim.items() if isinstance(lim, Mapping) else lim))
            for c, _ in items:
                if c not in cols:
                    raise SettingsError(f"max_lengths names unknown column {c!r}")
            out = replace(out, max_lengths=items)
        if "strict_lengths" in val:
            out = replace(out, strict_lengths=bool(val["strict_lengths"]))
        if "state_needs_country" in val:
            if val["state_needs_country"] not in (None, "report", "block"):
                raise SettingsError("validation.state_needs_country is report, block or null")
            out = replace(out, state_needs_country=val["state_needs_country"])
        keep = doc.get("deduplication", {}).get("keep")
        if keep is not None:
            if keep not in ("most_complete", "last"):
                raise SettingsError(f"unknown deduplication preference {keep!r}")
            out = replace(out, keep=keep)
        return out
