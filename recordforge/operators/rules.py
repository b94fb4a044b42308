"""Declarative validation rules, verdicts, the valid/quarantine split and reasons.

A rule is a named boolean column (three-valued: NULL means "not decided") with
a rejection label.  Its ``blocking`` expression, when set, is ANDed into the
verdict with NULL read as False, so the verdict is never NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.functions.text import trim_spaces


@dataclass(frozen=True)
class Rule:
    """``flag`` is the output column; ``check`` builds its predicate; ``reason`` labels a FALSE flag.

    ``blocking`` builds the verdict term; None means the rule is reported but never rejects.
    """

    flag: str
    check: Callable[[], Column]
    reason: str
    blocking: Callable[[], Column] | None = None


def required(columns: Sequence[str]) -> Column:
    """All columns non-NULL and non-blank after trimming spaces; never NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (trim_spaces(F.col(c)) != F.lit(""))
    return F.coalesce(cond, F.lit(False))


def allowed_values(column: str, values: Sequence[str]) -> Column:
    """Exact membership; NULL for a NULL value."""
    return F.col(column).isin(list(values))


def allowed_or_null(column: str, values: Sequence[str]) -> Column:
    """NULL or exact membership; never NULL."""
    return F.col(column).isNull() | F.col(column).isin(list(values))


def length_within(column: str, limit: int, null_as_empty: bool = True) -> Column:
    c = F.coalesce(F.col(column), F.lit("")) if null_as_empty else F.col(column)
    return F.length(c) <= F.lit(limit)


def max_lengths(limits: Sequence[tuple[str, int]], nullable_terms: Sequence[str] = (entity.NAME,)) -> Column:
    """AND of per-field limits; fields in ``nullable_terms`` make their term NULL when NULL."""
    cond = None
    for c, n in limits:
        term = length_within(c, n, null_as_empty=c not in nullable_terms)
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def state_needs_country(state: str = "StateCode", country: str = "CountryCode") -> Column:
    """A state code needs a country code; never NULL."""
    return F.col(state).isNull() | F.col(country).isNotNull()


def entity_rules(
    required_fields: Sequence[str] = entity.REQUIRED_FIELDS,
    allowed_types: Sequence[str] = entity.ALLOWED_TYPES,
    allowed_statuses: Sequence[str] = entity.ALLOWED_STATUSES,
    limits: Sequence[tuple[str, int]] = entity.MAX_LENGTHS,
    blocking_length_fields: Sequence[str] = entity.BLOCKING_LENGTH_FIELDS,
    strict_lengths: bool = False,
    state_needs_country_rule: str | None = None,
) -> list[Rule]:
    """The four entity rules, in reason order.

    ``state_needs_country_rule`` adds the state-needs-country check as a fifth
    rule: ``"report"`` labels failing rows without rejecting them, ``"block"``
    also rejects them.
    """
    limit_map = dict(limits)
    blocking = list(limits) if strict_lengths else [
        (c, limit_map[c]) for c in blocking_length_fields if c in limit_map
    ]

    def length_blocking() -> Column:
        return max_lengths(blocking)

    rules = [
        Rule("valid_required_fields", lambda: required(required_fields), entity.REASON_REQUIRED,
             lambda: F.col("valid_required_fields")),
        Rule("valid_entity_type", lambda: allowed_values(entity.TYPE, allowed_types), entity.REASON_TYPE,
             lambda: F.col("valid_entity_type")),
        Rule("valid_status", lambda: allowed_or_null("Status", allowed_statuses), entity.REASON_STATUS,
             lambda: F.col("valid_status")),
        Rule("valid_field_lengths", lambda: max_lengths(limits), entity.REASON_LENGTH,
             length_blocking if blocking else None),
    ]
    if state_needs_country_rule not in (None, "report", "block"):
        raise ValueError(f"state_needs_country_rule is report or block, not {state_needs_country_rule!r}")
    if state_needs_country_rule:
        rules.append(
            Rule("valid_country_state", state_needs_country, entity.REASON_COUNTRY_STATE,
                 (lambda: F.col("valid_country_state")) if state_needs_country_rule == "block" else None)
        )
    return rules


def validation_flags(df: DataFrame, rules: Sequence[Rule] | None = None, verdict: str = "is_valid") -> DataFrame:
    """Add one flag column per rule, then the never-NULL verdict."""
    rules = list(rules) if rules is not None else entity_rules()
    out = df.withColumns({r.flag: r.check() for r in rules})
    terms = [F.coalesce(r.blocking(), F.lit(False)) for r in rules if r.blocking is not None]
    v = F.lit(True)
    for t in terms:
        v = v & t
    return out.withColumn(verdict, v)


def reasons_array(rules: Sequence[Rule] | None = None) -> Column:
    """Labels of every FALSE flag, in rule order.

    NULL flags add nothing, unless nothing else says why a row is blocked: then
    the rules that block it on unknown values give their labels.
    """
    rules = list(rules) if rules is not None else entity_rules()
    failed = F.array_compact(F.array(*[F.when(~F.col(r.flag), F.lit(r.reason)) for r in rules]))
    unknown = F.array(*[F.when(~F.coalesce(r.blocking(), F.lit(False)), F.lit(r.reason)) for r in rules if r.blocking is not None])
    return F.when(F.size(failed) > 0, failed).otherwise(F.array_compact(unknown))


def rejection_reasons(rules: Sequence[Rule] | None = None, sep: str = "; ") -> Column:
    return F.array_join(reasons_array(rules), sep)


def split_valid(flagged: DataFrame, verdict: str = "is_valid") -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): two filters over one flagged table, no overlap and no loss."""
    return flagged.where(F.col(verdict)), flagged.where(~F.col(verdict))


def quarantine_reasons(
    flagged: DataFrame,
    rules: Sequence[Rule] | None = None,
    fields: Sequence[str] = entity.QUARANTINE_FIELDS,
    date_fields: Sequence[str] = entity.DATE_FIELDS,
    verdict: str = "is_valid",
    date_format: str = entity.OUTPUT_DATE_FORMAT,
) -> DataFrame:
    """Rejected rows: the quarantine fields with dates as text, then ``rejection_reasons``."""
    cols = [
        F.date_format(F.col(c), date_format).alias(c) if c in date_fields else F.col(c)
        for c in fields
    ]
    return flagged.where(~F.col(verdict)).select(*cols, rejection_reasons(rules).alias("rejection_reasons"))


def strict_verdict(flagged: DataFrame, verdict: str = "is_valid", lengths: str = "valid_field_lengths") -> Column:
    return F.col(verdict) & F.coalesce(F.col(lengths), F.lit(False))
