"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

The folder must contain ``export_files``, ``export_rows``, ``period_overrides``,
``header_aliases``, ``customer_rules`` and ``filter_presets`` as Parquet
(``<folder>/<name>.parquet``).  Every job returns a DataFrame; nothing is
collected.  Jobs that write tables put them under the session's shared
checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from slaframe.config import DEFAULT_SETTINGS, Settings
from slaframe.operators import backlog, binding, changes, compare, filters, findings, kpis, manifest, periods, quality, rankings, summaries, treat
from slaframe.plans import filtered_reports, ingest, reports, stored_reports
from slaframe.session import materialize, shared_dir
from slaframe.sources import records
from slaframe.sources.tables import ExportTables


def load(spark: SparkSession, tables_dir: str) -> ExportTables:
    return ExportTables.load(spark, tables_dir)


def current_rows(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Current treated rows: the export that counts for each desk and month.

    For reports that read the rows once: Spark computes only the columns they use.
    """
    return treat.current_treated_tickets(load(spark, tables_dir), settings)


def current(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Current treated rows, written once to the shared checkpoint folder, for reports with several branches."""
    return materialize(current_rows(spark, tables_dir, settings))


# Ingest and treatment -------------------------------------------------------


def schema_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return binding.schema_mapping(load(spark, tables_dir))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.ingest_manifest(load(spark, tables_dir))


def period_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    return periods.period_tagging(t.export_files, t.period_overrides)


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.period_labels(current_rows(spark, tables_dir))


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treat.date_parse_audit(load(spark, tables_dir))


def ticket_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treat.ticket_classification(treat.treated_tickets(load(spark, tables_dir)))


def customer_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treat.customer_consolidation(load(spark, tables_dir))


def treated_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treat.treated_tickets(load(spark, tables_dir))


def duplicate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.duplicate_periods(load(spark, tables_dir))


def latest_export_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.latest_export_per_period(load(spark, tables_dir))


def repeated_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    catalog = materialize(binding.file_catalog(t))
    return manifest.repeated_record_audit(t, treat.treated_tickets(t, catalog=catalog), catalog=catalog)


def late_upload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    catalog = materialize(binding.file_catalog(t))
    return manifest.late_upload_audit(t, treat.treated_tickets(t, catalog=catalog), catalog=catalog)


def corrected_export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    catalog = materialize(binding.file_catalog(t))
    return changes.corrected_export_changes(treat.treated_tickets(t, catalog=catalog), catalog)


# KPIs and frequencies ---------------------------------------------------------


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_summary(current_rows(spark, tables_dir))


def monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_history(current_rows(spark, tables_dir))


def daily_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.daily_backlog(current_rows(spark, tables_dir))


def customer_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.customer_monthly_kpis(current_rows(spark, tables_dir))


def category_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.category_monthly_kpis(current_rows(spark, tables_dir))


def volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.volume_leaders(current(spark, tables_dir))


def root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.root_causes(current(spark, tables_dir))


def dimension_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.dimension_frequency(current_rows(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.status_distribution(current_rows(spark, tables_dir))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.status_share(current_rows(spark, tables_dir))


def kpi_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_long(current(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_distinct_customers_by_month(current_rows(spark, tables_dir))


def approx_top_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_top_requests(current(spark, tables_dir))


# Agents and rankings ------------------------------------------------------------


def agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.agent_scorecard(current_rows(spark, tables_dir))


def desk_agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.desk_agent_scorecard(current_rows(spark, tables_dir))


def agent_quality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.agent_quality_ranking(rankings.agent_scorecard(current_rows(spark, tables_dir)))


def agent_workload_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.agent_workload_ranking(rankings.agent_scorecard(current_rows(spark, tables_dir)))


def agent_handling_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.agent_handling_time(rankings.agent_scorecard(current_rows(spark, tables_dir)))


def top_agents_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_agents_status_mix(current(spark, tables_dir))


def top_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_by_volume(current_rows(spark, tables_dir))


def top_breach_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_breach_causes(current_rows(spark, tables_dir))


def top_delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_delay_causes(current_rows(spark, tables_dir))


# Comparisons ------------------------------------------------------------------------


def frequency_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.frequency_comparison(current(spark, tables_dir))


def status_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.status_comparison(current(spark, tables_dir))


def kpi_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.kpi_comparison(current(spark, tables_dir))


def desk_kpi_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.desk_kpi_comparison(current(spark, tables_dir))


def customer_kpi_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.customer_kpi_comparison(current(spark, tables_dir))


def status_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.status_by_period(current(spark, tables_dir))


def top_comparison_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.top_comparison_long(compare.frequency_comparison(current(spark, tables_dir)))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current(spark, tables_dir)
    return compare.top_movers(compare.frequency_comparison(cur), compare.month_pairs(cur))


# Findings -------------------------------------------------------------------------------


def sla_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.sla_rating(current_rows(spark, tables_dir))


def category_sla_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.category_sla_rating(current_rows(spark, tables_dir))


def customer_sla_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.customer_sla_rating(current_rows(spark, tables_dir))


def kpi_delta_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.kpi_delta_verdicts(current(spark, tables_dir))


def change_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.change_findings(current(spark, tables_dir))


def customer_change_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.change_findings(current(spark, tables_dir), ["customer"], "either").select(
        "period", "customer", "ordinal", "rule", "direction", "difference"
    )


def attention_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.attention_alerts(current(spark, tables_dir))


def customer_attention_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.attention_alerts(current(spark, tables_dir), ["customer"], "current")


def main_concern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.main_concern(current(spark, tables_dir))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.executive_summary(current(spark, tables_dir))


# Quality audits --------------------------------------------------------------------------


def completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.completeness_audit(current_rows(spark, tables_dir))


def totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.totals_reconciliation(current_rows(spark, tables_dir))


def audit_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_matrix(current(spark, tables_dir))


def customer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_name_variants(current_rows(spark, tables_dir))


# Saved filters -----------------------------------------------------------------------------


def _presets(spark: SparkSession, tables_dir: str):
    return current(spark, tables_dir), filters.load_presets(load(spark, tables_dir).filter_presets)


def dimension_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.dimension_filter(*_presets(spark, tables_dir))


def opened_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.opened_range_filter(*_presets(spark, tables_dir))


def baseline_filter_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.baseline_filter_scope(*_presets(spark, tables_dir))


def preset_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.preset_kpis(*_presets(spark, tables_dir))


def preset_agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.preset_agent_scorecard(*_presets(spark, tables_dir))


def preset_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.preset_comparison(*_presets(spark, tables_dir))


def filter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_coverage(*_presets(spark, tables_dir))


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_domains(current(spark, tables_dir))


def opened_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.opened_date_bounds(current_rows(spark, tables_dir))


def any_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one summary per month, then answers every range of months from the summaries alone."""
    return summaries.range_summaries(materialize(summaries.month_summaries(current_rows(spark, tables_dir))))


# Stored tables and report bundles ------------------------------------------------------------


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ingest_treat_exports(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return ingest.ingest_treat_exports(load(spark, tables_dir), store or new_store(spark, "store"))


def treated_month_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return ingest.treated_month_upsert(load(spark, tables_dir), store or new_store(spark, "store"))


def ingest_restart_resume(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return ingest.ingest_restart_resume(load(spark, tables_dir), store or new_store(spark, "store"))


def stored_report_refresh(
    spark: SparkSession, tables_dir: str, store: str | None = None, reports_dir: str | None = None
) -> DataFrame:
    store, reports_dir = store or new_store(spark, "store"), reports_dir or new_store(spark, "reports")
    return stored_reports.stored_report_refresh(load(spark, tables_dir), store, reports_dir)


def single_month_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return reports.single_month_report(current(spark, tables_dir), out or new_store(spark, "report"))


def comparison_history_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return reports.comparison_history_report(current(spark, tables_dir), out or new_store(spark, "report"))


def preset_report_bundle(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return filtered_reports.preset_report_bundle(*_presets(spark, tables_dir), out or new_store(spark, "report"))


# Record-level views ---------------------------------------------------------------------------


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.csv_ingest(load(spark, tables_dir))


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.workbook_ingest(load(spark, tables_dir))
