"""Jobs around the registry's stewards: golden records, corrected quarantine, history, and names that may be one entity.

Like ``plans.jobs``, each job takes a session and the folder of tables, returns
a DataFrame and puts what it writes into a new run folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.functions.dates import parse_date
from recordforge.operators import history as H
from recordforge.operators import dependencies as D
from recordforge.operators import profile as P
from recordforge.operators.dedup import group_key
from recordforge.operators.golden import filled_values, golden_records
from recordforge.operators.lookup import Lookups, apply_literal_steps, propose_aliases
from recordforge.operators.names import link_candidates, similar_name_pairs
from recordforge.operators.registry import change_detection
from recordforge.operators.rules import Rule, quarantine_reasons, validation_flags
from recordforge.operators.target import add_load_columns, map_to_target
from recordforge.plans import jobs
from recordforge.plans.batch import plan, read_optional
from recordforge.plans.settings import PipelineSettings
from recordforge.sources.sinks import read_text_folder, write_quarantine, write_table


@dataclass(frozen=True)
class StewardOutputs:
    """What a load returned, and where it wrote the rest."""

    loaded: DataFrame
    quarantine_path: str
    registry_path: str
    filled_path: str | None = None


def _load(
    flagged: DataFrame, rules: Sequence[Rule] | None, out_root: str, run_time: dt.datetime, registry_path: str | None, also: Sequence[str] = ()
) -> StewardOutputs:
    """Append the valid rows of a written table to the registry, and write the others with their reasons."""
    registry_path = registry_path or f"{out_root}/registry"
    existing = read_optional(flagged.sparkSession, registry_path)
    write_table(add_load_columns(map_to_target(flagged), run_time, existing), registry_path, mode="append")
    rejected = write_quarantine(quarantine_reasons(flagged, rules), f"{out_root}/quarantine", run_time)
    return StewardOutputs(map_to_target(flagged, (*entity.TARGET_COLUMNS, *[(c, c) for c in also])), rejected, registry_path)


def load_golden_records(
    spark: SparkSession, cleaned: DataFrame, out_root: str, run_time: dt.datetime, rules: Sequence[Rule] | None = None, registry_path: str | None = None
) -> StewardOutputs:
    """Merge each duplicate group of ``cleaned`` into one record, validate the records and load the valid ones.

    The origin of every filled value is written beside them, for rejected records too.
    """
    golden = golden_records(cleaned).withColumn("filled_fields", F.size("filled"))
    flagged = spark.read.parquet(write_table(validation_flags(golden, rules), f"{out_root}/golden"))
    filled = write_table(filled_values(flagged), f"{out_root}/filled_values")
    out = _load(flagged, rules, out_root, run_time, registry_path, ("group_rows", "filled_fields"))
    return StewardOutputs(out.loaded, out.quarantine_path, out.registry_path, filled)


def golden_record_load(spark: SparkSession, tables: str) -> DataFrame:
    return load_golden_records(spark, jobs.cleaned(spark, tables), jobs.run_folder(spark, "golden_record_load"), jobs.now()).loaded


#: Corrections that the stewards made to rejected values: alias to value, by field.
CORRECTIONS = {
    "EntityType": {"company": "Company", "LLC": "Company", "Corporation": "Company"},
    "Status": {"Closed": "Inactive", "Suspended": "Inactive"},
}


def reload_quarantine(
    spark: SparkSession,
    quarantine_path: str,
    corrections: Mapping[str, Mapping[str, str | None]],
    out_root: str,
    run_time: dt.datetime,
    rules: Sequence[Rule] | None = None,
    registry_path: str | None = None,
) -> StewardOutputs:
    """Correct the written quarantine at ``quarantine_path``, load the rows that now pass and quarantine the others anew.

    A correction replaces a field's whole value, in any case.  Values without
    one stay, and nothing else is cleaned or deduplicated again.  Only
    quarantined rows are read, so no row that was loaded before is loaded twice.
    """
    rows = read_text_folder(spark, quarantine_path, [*entity.QUARANTINE_FIELDS, "rejection_reasons"]).drop("rejection_reasons")
    rows = rows.withColumns({c: parse_date(F.col(c), ["yyyy-M-d"]) for c in entity.DATE_FIELDS})
    lookups = Lookups({field: {alias.upper(): value for alias, value in aliases.items()} for field, aliases in corrections.items()})
    corrected = apply_literal_steps(rows, lookups, [(field, field, field) for field in corrections])
    flagged = spark.read.parquet(write_table(validation_flags(corrected, rules), f"{out_root}/corrected"))
    return _load(flagged, rules, out_root, run_time, registry_path)


def quarantine_reload(spark: SparkSession, tables: str, corrections: Mapping[str, Mapping[str, str | None]] = CORRECTIONS) -> DataFrame:
    """Run the batch, then reload what it quarantined with the stewards' corrections, into the same registry."""
    first = jobs.batch_outputs(spark, tables, "entity_batch_load")
    out = jobs.run_folder(spark, "quarantine_reload")
    return reload_quarantine(spark, first.quarantine_path, corrections, out, jobs.now(), registry_path=first.registry_path).loaded


def registry_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write every version of every entity, over the registry's loads and one upsert for each extract file, and read it back."""
    history = H.registry_history(jobs.registry(spark, tables), jobs.cleaned(spark, tables))
    return spark.read.parquet(write_table(history, f"{jobs.run_folder(spark, 'registry_history')}/history"))


def registry_at_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """The registry version that stood when each extract row arrived."""
    return H.registry_at_arrival(jobs.registry(spark, tables), jobs.cleaned(spark, tables))


def fuzzy_name_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pairs of similar names among rows without a registration number as the stewards' review queue."""
    rows = jobs.deduplicated(spark, tables).where(F.col(entity.REGISTRATION).isNull())
    return spark.read.parquet(write_table(similar_name_pairs(rows), f"{jobs.run_folder(spark, 'fuzzy_name_pairs')}/review_queue"))


def registry_link_candidates(spark: SparkSession, tables: str) -> DataFrame:
    registry = jobs.registry(spark, tables)
    return link_candidates(change_detection(jobs.targeted(spark, tables), registry), registry)


def withdraw_failed_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Write the registry as it stands without the files whose load never succeeded, and return every entity that this changes.

    A file is withdrawn when it has attempts in the load log, but none that
    succeeded.  An entity is ``removed`` when only such files brought it, else ``restored``.
    The run folder holds the registry in ``part=registry``, beside the keys of removed entities in ``part=removed``.
    """
    registry, cleaned = jobs.registry(spark, tables), jobs.cleaned(spark, tables)
    log = spark.read.parquet(f"{tables}/load_log.parquet")
    withdrawn = log.groupBy("source_file").agg(F.max(F.col("outcome") == "succeeded").alias("done")).where("not done")
    corrected = H.corrected_registry(registry, cleaned, withdrawn)
    part = F.when(F.col("action") == "removed", "removed").otherwise("registry")
    entities = corrected.withColumn("part", part)
    written = write_table(entities, jobs.run_folder(spark, "withdraw_failed_loads"), partition_by=["part"])
    return spark.read.schema(entities.schema).parquet(written).where("action is not null").drop("part")


def settings_impact(
    spark: SparkSession, tables: str, old: Mapping | None = None, new: Mapping = jobs.CONFIGURED_SETTINGS
) -> DataFrame:
    """Every entity whose outcome or loaded values differ between two settings documents; nothing is loaded.

    Both documents are checked before any data is read.
    """
    both = [PipelineSettings.from_document(dict(document or {})) for document in (old, new)]
    raw, lookups = jobs.extract(spark, tables), jobs.lookups(spark, tables)
    kind, value = group_key()
    values = F.struct(*[F.col(source).alias(name) for source, name in entity.TARGET_COLUMNS])
    runs = [
        plan(raw, lookups, settings).flagged.select(
            kind.alias("key_kind"), value.alias("key_value"),
            F.when(F.col("is_valid"), "loaded").otherwise("quarantined").alias(f"{name}_outcome"), values.alias(name),
        ).where("key_kind is not null")
        for name, settings in zip(("old", "new"), both, strict=True)
    ]
    changed = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in entity.TARGET_NAMES]
    loaded = (F.col("old_outcome") == "loaded") & (F.col("new_outcome") == "loaded")
    compared = runs[0].join(runs[1], ["key_kind", "key_value"]).withColumn("changed_columns", F.when(loaded, F.concat_ws(",", *changed)))
    return compared.where("old_outcome <> new_outcome or changed_columns <> ''").drop("old", "new")


def alias_proposals(spark: SparkSession, tables: str) -> DataFrame:
    """Write proposed aliases for unmapped country and state names for review, and return them."""
    names = {"country": ("Country", "CountryCode"), "state": ("State", "StateCode")}
    proposals = propose_aliases(jobs.trimmed(spark, tables), jobs.value_map(spark, tables), names)
    return spark.read.parquet(write_table(proposals, f"{jobs.run_folder(spark, 'alias_proposals')}/proposals"))


#: Fields among which dependencies are sought: all but the id.
DEPENDENCY_FIELDS = tuple(f for f in entity.FIELDS if f != entity.ID)


def field_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Find which fields decide others, and write the rows that break the rule with the value usual in their group.

    Repeats of a file's line count once.  The search reads the needed values
    several times, so they are written first.  Over many rows, dependencies
    are written one after the other, so that only one shuffles the rows at a time.
    """
    out = jobs.run_folder(spark, "field_dependencies")
    with D.brief_shuffles(spark):
        cleaned = jobs.cleaned(spark, tables).select(*jobs.PROV, *DEPENDENCY_FIELDS)
        total = jobs.extract(spark, tables).count()
        for lines in D.slices(cleaned, jobs.PROV, total):
            write_table(lines.dropDuplicates(list(jobs.PROV)), f"{out}/lines", mode="append")
        rows = spark.read.parquet(f"{out}/lines")
        found = D.find_dependencies(rows, DEPENDENCY_FIELDS)
        step = D.ROWS_PER_SLICE // max(total, 1) + 1
        groups = [found[k : k + step] for k in range(0, len(found), step)] or [[]]
        for chosen in groups:
            write_table(D.usual_values(rows, chosen), f"{out}/usual_values", mode="append")
        usual = spark.read.parquet(f"{out}/usual_values")
        for chosen in groups:
            write_table(D.exception_rows(rows, chosen, usual, jobs.PROV), f"{out}/exceptions", mode="append")
    return spark.createDataFrame(
        [(",".join(d.determinant), d.dependent, d.rows, d.exception_rows) for d in found],
        "determinant string, dependent string, rows bigint, exception_rows bigint",
    )


def file_profiles(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Profile the files that have no stored profile yet, and combine the profiles of all files.

    Profiles are kept at ``store``; name one to keep them beyond the session's
    checkpoint directory.  A file whose number of rows or first arrival changed
    is profiled anew.
    """
    store = store or jobs.kept_folder(spark, "file_profiles", tables)
    raw = jobs.extract(spark, tables)
    files, identity = P.file_arrivals(raw), ["source_file", "rows", "first_received"]
    stored = read_optional(spark, store)
    new = files if stored is None else files.join(stored, identity, "left_anti")
    names = [r["source_file"] for r in new.select("source_file").collect()]
    if names or stored is None:
        write_table(P.file_profiles(raw.where(F.col(entity.SOURCE_FILE).isin(names))), store, mode="append")
    profiles = spark.read.parquet(store).dropDuplicates([*identity, "column_name"])
    return P.combined_profiles(profiles.join(files, identity, "left_semi"))
