"""Ready-made jobs over a folder of parquet tables.

Each job takes a session and the folder holding ``entity_extract``,
``value_map``, ``target_entities``, ``load_log`` and ``match_labels`` (one
parquet table each) and returns a DataFrame.  Jobs that write put their
output in a fresh run folder under the session's checkpoint directory, the
shared location the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.operators import clean as C
from recordforge.operators import dedup as D
from recordforge.operators import metrics as M
from recordforge.operators import profile as P
from recordforge.operators import registry as R
from recordforge.operators import rules as V
from recordforge.operators import target as T
from recordforge.operators.lookup import Lookups, literal_lookup, load_lookups
from recordforge.plans import batch
from recordforge.plans.settings import PipelineSettings
from recordforge.plans.sqlsteps import packaged_steps, sql_chain, sql_step
from recordforge.sources import jdbc
from recordforge.sources.readers import read_extract, read_format
from recordforge.sources.sinks import read_text_folder, write_audit, write_quarantine, write_table

PROV = (entity.SOURCE_FILE, entity.SOURCE_LINE)


# ----------------------------------------------------------------------------- inputs


def extract(spark: SparkSession, tables: str) -> DataFrame:
    return read_extract(spark, f"{tables}/entity_extract.parquet")


def value_map(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/value_map.parquet")


def lookups(spark: SparkSession, tables: str) -> Lookups:
    """The lookup table, checked and as literal maps."""
    return load_lookups(value_map(spark, tables))


def registry(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/target_entities.parquet")


def trimmed(spark: SparkSession, tables: str) -> DataFrame:
    return C.trim_to_null(extract(spark, tables))


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    return C.clean(extract(spark, tables), lookups(spark, tables))


def deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    return D.deduplicate(cleaned(spark, tables))


def flagged(spark: SparkSession, tables: str) -> DataFrame:
    return V.validation_flags(deduplicated(spark, tables))


def targeted(spark: SparkSession, tables: str) -> DataFrame:
    return T.map_to_target(flagged(spark, tables))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output, under the session's checkpoint directory."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/recordforge/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def kept_folder(spark: SparkSession, name: str, tables: str) -> str:
    """The folder that a job keeps for one folder of tables, run after run, under the session's checkpoint directory."""
    return f"{run_folder(spark, name).rsplit('/', 1)[0]}/{name}/{hashlib.sha256(tables.encode()).hexdigest()[:16]}"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ----------------------------------------------------------------------------- cleansing


def trim_to_null(spark: SparkSession, tables: str) -> DataFrame:
    return trimmed(spark, tables)


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    return C.parse_dates(trimmed(spark, tables))


def resolve_ambiguous_dates(spark: SparkSession, tables: str) -> DataFrame:
    t = trimmed(spark, tables)
    return C.resolve_ambiguous_dates(t).select(
        *PROV, entity.ID, F.col("IncorporationDate").alias("incorporation_text"), "month_first", "day_first"
    )


def format_dates(spark: SparkSession, tables: str) -> DataFrame:
    return C.format_dates(cleaned(spark, tables))


def map_values(spark: SparkSession, tables: str) -> DataFrame:
    """Per row and lookup field: source, value before, value after and whether an alias matched."""
    t = trimmed(spark, tables)
    lk = lookups(spark, tables)
    cols = []
    for field, source, target in entity.LOOKUP_STEPS:
        m = lk.literal(field)
        if m is None:
            after, hit = F.col(target), F.lit(False)
        else:
            after, hit = literal_lookup(m, F.upper(F.col(source)), F.col(target))
        cols.append(
            F.struct(
                F.lit(field).alias("field"),
                F.col(source).alias("source_value"),
                F.col(target).alias("before_value"),
                after.alias("after_value"),
                hit.alias("hit"),
            )
        )
    # One row per input row and field, from one pass over the input.
    return t.select(*PROV, entity.ID, F.explode(F.array(*cols)).alias("__m")).select(*PROV, entity.ID, "__m.*")


def standardize_country(spark: SparkSession, tables: str) -> DataFrame:
    return C.standardize_country(trimmed(spark, tables), lookups(spark, tables))


def standardize_state(spark: SparkSession, tables: str) -> DataFrame:
    return C.standardize_state(trimmed(spark, tables), lookups(spark, tables))


def standardize_status(spark: SparkSession, tables: str) -> DataFrame:
    return C.standardize_status(trimmed(spark, tables), lookups(spark, tables))


def standardize_industry(spark: SparkSession, tables: str) -> DataFrame:
    return C.standardize_industry(trimmed(spark, tables), lookups(spark, tables))


def map_values_coalesced(spark: SparkSession, tables: str) -> DataFrame:
    from recordforge.operators.lookup import map_values_coalesced as coalesced

    t = trimmed(spark, tables)
    out = coalesced(t, lookups(spark, tables), "country", ["CountryCode", "Country"], "country_resolved")
    return out.select(*PROV, entity.ID, "Country", "CountryCode", "country_resolved")


def clean_email(spark: SparkSession, tables: str) -> DataFrame:
    return C.clean_email(trimmed(spark, tables))


def clean(spark: SparkSession, tables: str) -> DataFrame:
    return cleaned(spark, tables)


# ----------------------------------------------------------------------------- deduplication


def completeness_score(spark: SparkSession, tables: str) -> DataFrame:
    c = cleaned(spark, tables)
    return c.select(
        *PROV,
        entity.ID,
        D.completeness_score(c).alias("completeness_score"),
        D.name_length(F.col(entity.NAME)).cast("int").alias("name_length"),
    )


def dedup_exact(spark: SparkSession, tables: str) -> DataFrame:
    return D.dedup_exact(cleaned(spark, tables))


def dedup_by_key(spark: SparkSession, tables: str) -> DataFrame:
    return D.dedup_by_key(cleaned(spark, tables))


def dedup_by_fallback_key(spark: SparkSession, tables: str) -> DataFrame:
    return D.dedup_by_fallback_key(cleaned(spark, tables))


def dedup_keep_keyless(spark: SparkSession, tables: str) -> DataFrame:
    return D.dedup_keep_keyless(cleaned(spark, tables))


def select_survivors(spark: SparkSession, tables: str) -> DataFrame:
    c = cleaned(spark, tables)
    return D.select_survivors(c, D.deduplicate(c))


def sort_by_id(spark: SparkSession, tables: str) -> DataFrame:
    return D.sort_by_id(deduplicated(spark, tables))


def deduplicate(spark: SparkSession, tables: str) -> DataFrame:
    return deduplicated(spark, tables)


def dedup_flagged(spark: SparkSession, tables: str) -> DataFrame:
    c = cleaned(spark, tables)
    f = D.dedup_flagged(c)
    return f.select(*PROV, entity.ID, "key_kind", "key_value", "group_rank", "is_survivor")


def dedup_keep_last(spark: SparkSession, tables: str) -> DataFrame:
    return D.dedup_keep_last(cleaned(spark, tables))


def dedup_summary(spark: SparkSession, tables: str) -> DataFrame:
    c = cleaned(spark, tables)
    return M.dedup_summary_table(c, D.deduplicate(c))


def dedup_by_tier_summary(spark: SparkSession, tables: str) -> DataFrame:
    return D.group_counts(cleaned(spark, tables))


# ----------------------------------------------------------------------------- validation


def _rule_job(spark: SparkSession, tables: str, flag: str) -> DataFrame:
    rule = next(r for r in V.entity_rules() if r.flag == flag)
    return cleaned(spark, tables).select(*PROV, entity.ID, rule.check().alias(flag))


def rule_required(spark: SparkSession, tables: str) -> DataFrame:
    return _rule_job(spark, tables, "valid_required_fields")


def rule_allowed_values(spark: SparkSession, tables: str) -> DataFrame:
    return _rule_job(spark, tables, "valid_entity_type")


def rule_allowed_or_null(spark: SparkSession, tables: str) -> DataFrame:
    return _rule_job(spark, tables, "valid_status")


def rule_max_lengths(spark: SparkSession, tables: str) -> DataFrame:
    return _rule_job(spark, tables, "valid_field_lengths")


def rule_state_needs_country(spark: SparkSession, tables: str) -> DataFrame:
    return cleaned(spark, tables).select(*PROV, entity.ID, V.state_needs_country().alias("valid_country_state"))


def validation_flags(spark: SparkSession, tables: str) -> DataFrame:
    return flagged(spark, tables)


def split_valid(spark: SparkSession, tables: str) -> DataFrame:
    f = flagged(spark, tables)
    valid, quarantined = V.split_valid(f)
    cols = list(deduplicated(spark, tables).columns)
    return valid.select(*cols, F.lit("valid").alias("side")).unionByName(
        quarantined.select(*cols, F.lit("quarantined").alias("side"))
    )


def quarantine_reasons(spark: SparkSession, tables: str) -> DataFrame:
    return V.quarantine_reasons(flagged(spark, tables))


def strict_length_validation(spark: SparkSession, tables: str) -> DataFrame:
    f = flagged(spark, tables)
    return f.select(*PROV, entity.ID, "is_valid", V.strict_verdict(f).alias("is_valid_strict"))


def rejection_stats(spark: SparkSession, tables: str) -> DataFrame:
    return M.rejection_stats(flagged(spark, tables))


def rejection_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    return M.rejection_breakdown(flagged(spark, tables))


# ----------------------------------------------------------------------------- target


def map_to_target(spark: SparkSession, tables: str) -> DataFrame:
    return targeted(spark, tables)


def select_final(spark: SparkSession, tables: str) -> DataFrame:
    return T.select_final(targeted(spark, tables))


def cast_to_target(spark: SparkSession, tables: str) -> DataFrame:
    return T.cast_to_target(trimmed(spark, tables))


def add_load_columns(spark: SparkSession, tables: str) -> DataFrame:
    return T.add_load_columns(targeted(spark, tables), now(), registry(spark, tables))


# ----------------------------------------------------------------------------- metrics


def profile_non_null(spark: SparkSession, tables: str) -> DataFrame:
    raw = extract(spark, tables)
    valid = flagged(spark, tables).where(F.col("is_valid"))
    return M.profile_non_null(raw, "raw").unionByName(M.profile_non_null(valid, "valid"))


def profile_missing(spark: SparkSession, tables: str) -> DataFrame:
    return M.profile_missing(extract(spark, tables))


def fix_counts(spark: SparkSession, tables: str) -> DataFrame:
    return M.fix_counts(extract(spark, tables), lookups(spark, tables))


def before_after(spark: SparkSession, tables: str) -> DataFrame:
    raw = extract(spark, tables)
    valid = flagged(spark, tables).where(F.col("is_valid"))
    return M.before_after(M.profile_non_null(raw, "raw"), M.profile_non_null(valid, "valid"))


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    raw_rows = extract(spark, tables).select(F.count("*")).scalar()
    return M.run_summary(raw_rows, flagged(spark, tables))


def per_file_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per source file: raw rows, rows lost to duplicates, quarantined rows and loaded rows."""
    raw = extract(spark, tables).groupBy(entity.SOURCE_FILE).agg(F.count("*").alias("raw_rows"))
    out = flagged(spark, tables).groupBy(entity.SOURCE_FILE).agg(
        F.count_if(~F.col("is_valid")).alias("quarantined_rows"),
        F.count_if(F.col("is_valid")).alias("loaded_rows"),
    )
    j = raw.join(out, entity.SOURCE_FILE, "left")
    q = F.coalesce(F.col("quarantined_rows"), F.lit(0))
    ld = F.coalesce(F.col("loaded_rows"), F.lit(0))
    return j.select(
        entity.SOURCE_FILE,
        "raw_rows",
        (F.col("raw_rows") - q - ld).alias("duplicate_rows"),
        q.alias("quarantined_rows"),
        ld.alias("loaded_rows"),
    )


# ----------------------------------------------------------------------------- profiles


def unmapped_values(spark: SparkSession, tables: str) -> DataFrame:
    return P.unmapped_values(trimmed(spark, tables), value_map(spark, tables))


def unparsed_dates(spark: SparkSession, tables: str) -> DataFrame:
    return P.unparsed_dates(trimmed(spark, tables))


def cross_file_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return P.cross_file_keys(cleaned(spark, tables))


def top_values(spark: SparkSession, tables: str) -> DataFrame:
    return P.top_values(extract(spark, tables))


def late_rows(spark: SparkSession, tables: str) -> DataFrame:
    return P.late_rows(extract(spark, tables))


def approx_distinct_profile(spark: SparkSession, tables: str) -> DataFrame:
    return P.approx_distinct_profile(extract(spark, tables))


def field_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    text = [c for c in entity.FIELDS if c not in entity.DATE_FIELDS]
    return P.field_length_quantiles(cleaned(spark, tables), text)


def hot_key_report(spark: SparkSession, tables: str) -> DataFrame:
    return P.hot_keys(cleaned(spark, tables))


def check_extract(spark: SparkSession, tables: str) -> DataFrame:
    """has_rows from a one-row probe of the table; has_columns from its schema."""
    df = spark.read.parquet(f"{tables}/entity_extract.parquet")
    has_columns = all(c in df.columns for c in entity.FIELDS)
    probe = df.limit(1).agg((F.count("*") > 0).alias("passed"))
    return probe.select(F.lit("has_rows").alias("check"), "passed").unionByName(
        probe.select(F.lit("has_columns").alias("check"), F.lit(has_columns).alias("passed"))
    )


# ----------------------------------------------------------------------------- registry


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    return R.duplicate_keys(registry(spark, tables))


def preload_integrity(spark: SparkSession, tables: str) -> DataFrame:
    return R.preload_integrity(registry(spark, tables), targeted(spark, tables))


def registry_duplicate_loads(spark: SparkSession, tables: str) -> DataFrame:
    return R.repeated_loads(registry(spark, tables))


def change_detection(spark: SparkSession, tables: str) -> DataFrame:
    return R.change_detection(targeted(spark, tables), registry(spark, tables))


def registry_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge this run's loadable rows into the registry and write the merged table."""
    merged = R.upsert(registry(spark, tables), targeted(spark, tables), now())
    path = write_table(merged, f"{run_folder(spark, 'registry_upsert')}/registry")
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------- whole runs


def batch_outputs(spark: SparkSession, tables: str, name: str, settings: PipelineSettings | None = None, **kw) -> batch.RunOutputs:
    return batch.run(
        spark, extract(spark, tables), lookups(spark, tables), run_folder(spark, name), now(), settings, **kw
    )


def entity_batch_load(spark: SparkSession, tables: str) -> DataFrame:
    return batch_outputs(spark, tables, "entity_batch_load").loaded


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return batch_outputs(spark, tables, "quality_report").report


def quality_report_json(spark: SparkSession, tables: str) -> DataFrame:
    out = batch_outputs(spark, tables, "quality_report_json", json_report=True)
    return spark.read.text(out.report_path.rsplit("/", 1)[0] + "/report_json").select(F.col("value").alias("document"))


# Settings of the configured run: day-first dates, LLC allowed, only the name required.
CONFIGURED_SETTINGS = {
    "dates": {"priority": "day_first"},
    "validation": {
        "allowed_types": ["Company", "Partnership", "Trust", "Nonprofit", "LLC"],
        "required_fields": ["EntityName"],
    },
}


def configured_batch_load(spark: SparkSession, tables: str, document: dict | None = None) -> DataFrame:
    settings = PipelineSettings.from_document(CONFIGURED_SETTINGS if document is None else document)
    return batch_outputs(spark, tables, "configured_batch_load", settings).loaded


def load_pending_files(spark: SparkSession, tables: str, log_path: str | None = None) -> DataFrame:
    """Load the files that no attempt has loaded yet, so that a rerun loads only what is new.

    Attempts are recorded at ``log_path``; by default, in one place for each
    folder of tables under the session's checkpoint directory.
    """
    from recordforge.plans.pending import load_pending

    log = spark.read.parquet(f"{tables}/load_log.parquet")
    out = run_folder(spark, "load_pending_files")
    log_path = log_path or kept_folder(spark, "load_log", tables)
    return load_pending(spark, extract(spark, tables), lookups(spark, tables), log, out, log_path, now()).loaded


# ----------------------------------------------------------------------------- sinks and sources


def write_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    q = V.quarantine_reasons(flagged(spark, tables))
    path = write_quarantine(q, run_folder(spark, "write_quarantine"), now())
    return read_text_folder(spark, path, list(q.columns))


def write_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    c = cleaned(spark, tables)
    path = write_audit(c, run_folder(spark, "write_audit"), now())
    return read_text_folder(spark, path, list(c.columns))


def read_format_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the 13 fields as JSON, Parquet and ORC, and read each back under the text schema."""
    fields = extract(spark, tables).select(*entity.FIELDS)
    root = run_folder(spark, "read_format")
    out = None
    for fmt in ("json", "parquet", "orc"):
        path = f"{root}/{fmt}"
        writer = fields.write.mode("overwrite").format(fmt)
        if fmt == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.save(path)
        back = read_format(spark, path, fmt).select(F.lit(fmt).alias("format"), *entity.FIELDS)
        out = back if out is None else out.unionByName(back)
    return out


def write_jdbc_job(spark: SparkSession, tables: str, url: str | None = None) -> DataFrame:
    """Append the loaded rows to a new table of the database at ``url`` (default: an embedded one) and read the table back."""
    url = url or f"jdbc:derby:memory:registry_{uuid.uuid4().hex[:8]};create=true"
    table = "entities"
    jdbc.run_statement(spark, url, jdbc.registry_ddl(table, database=jdbc.database_of(url)))
    rows = write_table(targeted(spark, tables), f"{run_folder(spark, 'write_jdbc')}/rows")
    jdbc.write_jdbc(jdbc.with_load_time(spark.read.parquet(rows), now()), url, table)
    back = jdbc.read_jdbc(spark, url, table)
    return back.select(
        F.col("entity_id").cast("bigint"),
        *[F.col(c) for c in entity.TARGET_NAMES],
        F.col("created_at").cast("timestamp"),
    )


def verify_load(spark: SparkSession, registry_path: str, tables: str) -> DataFrame:
    from recordforge.plans.pending import verify_append

    return verify_append(spark, registry_path, targeted(spark, tables), now())


def sql_step_job(spark: SparkSession, tables: str) -> DataFrame:
    text = packaged_steps("status_by_country")["status_by_country"]
    return sql_step(spark, text, {"extract": extract(spark, tables)}, defaults={"code": "US"})


def sql_chain_job(spark: SparkSession, tables: str) -> DataFrame:
    steps = packaged_steps("01_trim", "02_status", "03_count")
    t = {"extract": extract(spark, tables), "value_map": value_map(spark, tables)}
    return sql_chain(spark, steps, t, "extract", defaults={"lookup_field": "status"})


# ----------------------------------------------------------------------------- matching


def fuzzy_match_pairs(spark: SparkSession, tables: str) -> DataFrame:
    from recordforge.operators.fuzzy import match_pairs

    return match_pairs(deduplicated(spark, tables))


def fuzzy_entity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    from recordforge.operators.fuzzy import clusters, match_pairs

    d = deduplicated(spark, tables)
    return clusters(d, match_pairs(d))


def match_model_train(spark: SparkSession, tables: str) -> DataFrame:
    from recordforge.operators.model import train_out_of_fold

    labels = spark.read.parquet(f"{tables}/match_labels.parquet")
    return train_out_of_fold(labels, cleaned(spark, tables))


# ----------------------------------------------------------------------------- steward reports


def date_format_usage(spark: SparkSession, tables: str) -> DataFrame:
    return P.date_format_usage(trimmed(spark, tables))


def quarantine_by_rule_and_file(spark: SparkSession, tables: str) -> DataFrame:
    return M.rejections_by_file(flagged(spark, tables))
