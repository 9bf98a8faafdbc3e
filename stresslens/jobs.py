"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the Parquet tables it needs from ``tables_dir`` (files named
``<table>.parquet``) under their declared schemas and returns a DataFrame.
Snapshots, exports and reports replace those of the job's last run for the same
tables (see ``stresslens.session.output_folder``). Jobs that build stored tables
start in a fresh folder beside the session's checkpoints. Most jobs set the SQL
settings they rely on for the whole session, UTC as its time zone included
(``stresslens.session.apply_recommended_conf``).
The library functions they call take explicit paths for production use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stresslens.plans import analytics, curation, erasure, income_shock, incremental, learned, merchants, nightly, outlook, population, published, quality
from stresslens.plans import reconciliation, refresh, repair, reports, stress_periods, velocity, weight_fit
from stresslens.plans.chain import ScoringChain
from stresslens.plans.marts import PROFILE_COLUMNS
from stresslens.session import apply_recommended_conf, checkpoint, output_folder, run_folder
from stresslens.sources import sinks
from stresslens.sources.ledger import read_ledger, read_named, table_path

CUTOFF = incremental.DEFAULT_CUTOFF


def _txns(spark, d):
    return read_named(spark, d, "ledger_txns")


def _holders(spark, d):
    return read_named(spark, d, "account_holders")


def load_chain(spark: SparkSession, tables_dir: str) -> ScoringChain:
    apply_recommended_conf(spark)
    return ScoringChain(_txns(spark, tables_dir), _holders(spark, tables_dir))


def load_scored_chain(spark: SparkSession, tables_dir: str) -> ScoringChain:
    """The chain with its scores written out, for jobs that derive several tables from them."""
    chain = load_chain(spark, tables_dir)
    return chain.with_scores(checkpoint(chain.scores_units))


# ---- scoring chain -----------------------------------------------------------------------

def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated transactions of known holders with calendar columns and flags."""
    return load_chain(spark, tables_dir).staged


def spend_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: rolling 7/30-transaction spend, income, high-risk totals and acceleration."""
    return load_chain(spark, tables_dir).velocity()


def holder_month_velocity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder and month: peak and month-end rolling spend."""
    return velocity.holder_month_velocity_summary(load_chain(spark, tables_dir).velocity())


def monthly_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder-month: income, spend, high-risk, weekend and ATM totals with counts."""
    return load_chain(spark, tables_dir).monthly


def income_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder-month: rolling income statistics, changes, ratios and drop flags."""
    return load_chain(spark, tables_dir).signals


def stress_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder-month: the seven components, composite score, band, delta and 3-month mean."""
    return load_chain(spark, tables_dir).scores


def cohort_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort and month: holders, score statistics, band counts and shares."""
    return load_chain(spark, tables_dir).cohort_health()


def user_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored holder: latest month, lifetime history, persistence and intervention priority."""
    return load_chain(spark, tables_dir).user_risk_profile()


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One platform KPI row."""
    return load_chain(spark, tables_dir).kpi_summary()


# ---- sources, sinks and refreshes ---------------------------------------------------------

def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger deliveries read under the declared schema, exactly as stored."""
    txns, _ = read_ledger(spark, table_path(tables_dir, "ledger_txns"), table_path(tables_dir, "account_holders"))
    return txns


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the three marts and report their row counts."""
    pipe = load_scored_chain(spark, tables_dir)
    marts = dict(zip(refresh.MART_NAMES, (pipe.cohort_health(), pipe.user_risk_profile(), pipe.kpi_summary())))
    return sinks.materialize_marts(spark, marts, output_folder(spark, "marts", tables_dir))


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the KPI row, cohort health and the top-500 profiles as JSON records."""
    pipe = load_scored_chain(spark, tables_dir)
    exports = refresh.export_frames(pipe.kpi_summary(), pipe.cohort_health(), pipe.user_risk_profile())
    return sinks.export_json(spark, exports, output_folder(spark, "exports", tables_dir))


def export_users_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the holder table as CSV and return it read back under the declared schema."""
    path = run_folder(spark, "users-csv")
    sinks.export_users_csv(_holders(spark, tables_dir), path)
    return sinks.read_users_csv(spark, path)


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the staged, velocity, signal, score and mart relations as SQL views."""
    pipe = load_scored_chain(spark, tables_dir)
    relations = {
        "stg_transactions": pipe.staged,
        "int_spend_velocity": pipe.velocity(),
        "int_income_signals": pipe.signals,
        "int_stress_scores": pipe.scores,
        "mart_cohort_health": pipe.cohort_health(),
        "mart_user_risk_profile": pipe.user_risk_profile(),
        "mart_kpi_summary": pipe.kpi_summary(),
    }
    return sinks.publish_views(spark, relations)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source and output quality check with observed, expected and pass/fail."""
    pipe = load_scored_chain(spark, tables_dir)
    return quality.quality_report(spark, pipe.txns, pipe.holders, pipe.user_risk_profile(), pipe.cohort_health(), output_folder(spark, "quality", tables_dir))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate, score, snapshot, check and export; returns the run report."""
    return refresh.daily_refresh(spark, _txns(spark, tables_dir), _holders(spark, tables_dir), output_folder(spark, "refresh", tables_dir))


def dashboard_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the six dashboard datasets; returns (dataset, row_count)."""
    return refresh.dashboard_datasets(
        spark, _txns(spark, tables_dir), _holders(spark, tables_dir), output_folder(spark, "dashboard", tables_dir)
    )


# ---- dashboard reports -------------------------------------------------------------------

def platform_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: band shares of the platform and the mean of cohort means."""
    return reports.platform_timeline(load_chain(spark, tables_dir).cohort_health())


def cohort_stress_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stress score per month and cohort."""
    return reports.cohort_stress_trend(load_chain(spark, tables_dir).scores_units)


def cohort_component_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, the mean of each stress component."""
    return reports.cohort_component_means(load_chain(spark, tables_dir).scores_units)


def component_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the component means for the focus cohort and for every cohort."""
    return reports.component_breakdown(reports.cohort_component_means(load_chain(spark, tables_dir).scores_units))


def latest_cohort_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, the latest non-NULL value of every cohort-health measure."""
    return reports.latest_cohort_snapshot(load_chain(spark, tables_dir).cohort_health())


def cohort_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, the mean stress persistence rate of its holders."""
    return reports.cohort_persistence(load_chain(spark, tables_dir).user_risk_profile())


def top_risk_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 highest-priority risk profiles."""
    return reports.top_risk_users(load_chain(spark, tables_dir).user_risk_profile())


def intervention_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's default queue: the 20 at-risk holders with the highest priority."""
    return reports.intervention_queue(load_chain(spark, tables_dir).user_risk_profile())


def filtered_intervention_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue as a team that looks after two cohorts filters it: moderate to critical, 50 holders."""
    profile = load_chain(spark, tables_dir).user_risk_profile()
    return reports.intervention_queue(profile, ("MODERATE", "HIGH", "CRITICAL"), ("gig_worker", "recovering"), 50)


def cohort_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohorts among profiled holders."""
    return reports.cohort_list(load_chain(spark, tables_dir).user_risk_profile())


# ---- curation ----------------------------------------------------------------------------

def ledger_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated ledger (latest delivery per transaction) and return it."""
    path = run_folder(spark, "curated-ledger")
    curation.ledger_dedup(_txns(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_ledger_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the curated ledger before the cutoff and merge the later batch into it in place."""
    return curation.incremental_ledger_merge(spark, _txns(spark, tables_dir), CUTOFF, run_folder(spark, "ledger-merge"))


def holder_changes_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the holder change feed to the holder table in place."""
    return curation.holder_changes_merge(
        spark, _holders(spark, tables_dir), read_named(spark, tables_dir, "holder_changes"), run_folder(spark, "holders")
    )


def holder_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned holder attributes with validity intervals."""
    return curation.holder_history(_holders(spark, tables_dir), read_named(spark, tables_dir, "holder_changes"))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split deliveries into a clean table and a quarantine table with reasons; return the quarantine."""
    base = run_folder(spark, "quarantine")
    return curation.quarantine_invalid_rows(
        _txns(spark, tables_dir), _holders(spark, tables_dir), read_named(spark, tables_dir, "spend_categories"),
        os.path.join(base, "clean"), os.path.join(base, "quarantine"),
    )


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated transactions that belong to no holder."""
    return curation.orphan_transactions(_txns(spark, tables_dir), _holders(spark, tables_dir))


def idle_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders without any delivery."""
    return curation.idle_holders(_txns(spark, tables_dir), _holders(spark, tables_dir))


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions delivered more than once."""
    return curation.duplicate_transaction_report(_txns(spark, tables_dir))


def ledger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, NULL and distinct counts of every ledger column."""
    apply_recommended_conf(spark)  # smaller tasks hold fewer distinct values at once
    return curation.ledger_profile(_txns(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late deliveries per transaction month."""
    return curation.late_row_report(_txns(spark, tables_dir))


# ---- incremental -------------------------------------------------------------------------

def restatement_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest month per holder whose scores a post-cutoff batch may change."""
    return incremental.restatement_scope(_txns(spark, tables_dir), _holders(spark, tables_dir), CUTOFF)


def incremental_stress_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores refreshed in place after the post-cutoff batch."""
    return incremental.incremental_stress_refresh(
        spark, _txns(spark, tables_dir), _holders(spark, tables_dir), CUTOFF, run_folder(spark, "scores")
    )


def as_of_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk profiles as a run at the cutoff would have produced them."""
    return incremental.as_of_risk_profile(_txns(spark, tables_dir), _holders(spark, tables_dir), CUTOFF)


def incremental_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk profiles after the stored tables took in all deliveries and holder changes since the cutoff."""
    pipe = load_chain(spark, tables_dir)
    changes = read_named(spark, tables_dir, "holder_changes")
    state = nightly.incremental_daily_refresh(spark, pipe.txns, pipe.holders, changes, CUTOFF, run_folder(spark, "nightly"))
    return state.read("profiles").select(*PROFILE_COLUMNS)


def erase_deleted_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase deleted holders from stored copies of all tables; returns what was removed from each."""
    pipe = load_scored_chain(spark, tables_dir)
    tables = (pipe.txns, pipe.holders, read_named(spark, tables_dir, "holder_changes"), pipe.scores, pipe.user_risk_profile())
    folder = run_folder(spark, "erasure")
    group = erasure.stored_for_erasure(spark, folder)
    erasure.store_tables(group, dict(zip(erasure.TABLES, tables)))
    return erasure.erase_holders(spark, group, os.path.join(folder, "exports"))


# ---- published scores --------------------------------------------------------------------

def published_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's score as its own month-end run published it, beside today's score."""
    pipe = load_chain(spark, tables_dir)
    return published.published_score_history(published.published_scores(pipe.txns, pipe.holders), pipe.scores)


def early_warning_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of published stress bands one to three months ahead."""
    pipe = load_chain(spark, tables_dir)
    return published.early_warning_backtest(published.published_scores(pipe.txns, pipe.holders), published.stress_outcomes(pipe.staged))


def stress_weight_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component weights learned from labelled stress periods; how they do on other holders is written beside them."""
    pipe = load_chain(spark, tables_dir)
    weights, comparison = weight_fit.stress_weight_fit(pipe.scores, published.stress_outcomes(pipe.staged))
    comparison.write.mode("overwrite").parquet(output_folder(spark, "stress-weights", tables_dir))
    return weights


# ---- audits and repairs --------------------------------------------------------------------

def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: what became of every delivery and its amount, beside the cash-flow totals."""
    pipe = load_chain(spark, tables_dir)
    return reconciliation.ledger_reconciliation(pipe.txns, pipe.holders, pipe.monthly_cents)


def repair_and_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores before and after misspelt ids, categories, types and cohorts are repaired in stored copies."""
    pipe = load_chain(spark, tables_dir)
    categories = [r["category"] for r in read_named(spark, tables_dir, "spend_categories").collect()]  # a short, fixed list
    return repair.rescored(pipe.scores, *repair.write_repaired(pipe.curated, pipe.holders, categories, run_folder(spark, "repair")))


def merchant_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant behind every merchant text of the ledger."""
    return merchants.merchant_directory(load_chain(spark, tables_dir).curated)


def income_shock_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's score and band if the latest month's income fell by 10, 30 or 50 percent."""
    monthly = checkpoint(load_chain(spark, tables_dir).monthly_cents)
    return income_shock.income_shock_test(monthly, load_chain(spark, tables_dir).with_monthly(monthly).user_risk_profile())


def score_fairness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False alerts and missed stress periods of the score, by state and by age."""
    pipe = load_chain(spark, tables_dir)
    return stress_periods.score_fairness_audit(pipe.scores, published.stress_outcomes(pipe.staged), pipe.holders)


def stress_onset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How spending shifts between categories around the start of stress periods."""
    return stress_periods.stress_onset_profile(load_chain(spark, tables_dir).staged)


# ---- analytics ---------------------------------------------------------------------------

def weekly_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder and week: debit, credit and high-risk totals and count."""
    return analytics.weekly_user_spend(load_chain(spark, tables_dir).staged)


def category_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and category: counts, holders and amounts."""
    return analytics.category_monthly_spend(load_chain(spark, tables_dir).staged)


def state_month_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and month: holders, mean score and alerts."""
    return analytics.state_month_health(load_chain(spark, tables_dir).scores_units)


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort and channel: debit spend and share."""
    return analytics.channel_mix(load_chain(spark, tables_dir).staged)


def weekday_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort and weekday: debit count, amount and ticket size."""
    return analytics.weekday_spend_profile(load_chain(spark, tables_dir).staged)


def merchant_spend_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the top ten merchants by debit spend."""
    return analytics.merchant_spend_ranking(load_chain(spark, tables_dir).staged)


def declared_vs_observed_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against observed monthly income per holder."""
    pipe = load_chain(spark, tables_dir)
    return analytics.declared_vs_observed_income(pipe.signals, pipe.holders)


def band_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band-to-band moves between consecutive active months."""
    return analytics.band_transitions(load_chain(spark, tables_dir).scores_units)


def at_risk_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and current at-risk month streaks per holder."""
    return analytics.at_risk_streaks(load_chain(spark, tables_dir).scores_units)


def first_at_risk_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First at-risk month per holder and its distance from account opening."""
    pipe = load_chain(spark, tables_dir)
    return analytics.first_at_risk_month(pipe.scores_units, pipe.holders)


def cohort_top_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, the ten highest-priority holders."""
    return analytics.cohort_top_queue(load_chain(spark, tables_dir).user_risk_profile())


def monthly_kpi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI row for every month."""
    return analytics.monthly_kpi_series(load_chain(spark, tables_dir).scores_units)


def stress_period_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending inside and outside labelled stress periods."""
    return analytics.stress_period_lift(load_chain(spark, tables_dir).staged)


def top_spend_accelerations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 sharpest rises in short-window spend."""
    return analytics.top_spend_accelerations(load_chain(spark, tables_dir).velocity())


def new_critical_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders newly escalated to CRITICAL in their latest month."""
    pipe = load_chain(spark, tables_dir)
    return analytics.new_critical_holders(pipe.scores_units, pipe.user_risk_profile())


def stress_period_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive stress-labelled transactions per holder."""
    return analytics.stress_period_episodes(load_chain(spark, tables_dir).staged)


def cohort_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit and credit totals with cohort, month and grand subtotals."""
    return analytics.cohort_month_rollup(load_chain(spark, tables_dir).staged)


# ---- population views ----------------------------------------------------------------------

def holder_score_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's current score as a percentile rank within its cohort."""
    return population.holder_score_percentile(load_chain(spark, tables_dir).user_risk_profile())


def band_steady_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run band shares implied by the observed month-to-month band transitions."""
    scores = load_chain(spark, tables_dir).scores_units
    return population.band_steady_state(spark, scores, analytics.band_transitions(scores))


def point_in_time_cohort_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort-month health under the cohort each holder had at the time."""
    history = curation.holder_history(_holders(spark, tables_dir), read_named(spark, tables_dir, "holder_changes"))
    return population.point_in_time_cohort_health(load_chain(spark, tables_dir).scores, history)


def approx_cohort_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score median and 90th percentile per cohort and month."""
    return population.approx_cohort_percentiles(load_chain(spark, tables_dir).scores)


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active holders per month."""
    return population.approx_monthly_active_users(load_chain(spark, tables_dir).staged)


def approx_category_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per category."""
    return population.approx_category_amount_quantiles(load_chain(spark, tables_dir).staged)


def approx_top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants with at least 2% of the curated rows that name a merchant."""
    return population.top_merchants(load_chain(spark, tables_dir).curated)


def stratified_user_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 5% review sample of holders, drawn at the same rate in every cohort."""
    return population.stratified_user_sample(_holders(spark, tables_dir))


# ---- early warning ---------------------------------------------------------------------------

def next_month_stress_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's expected score for the month after its latest scored month."""
    return outlook.next_month_stress_forecast(load_chain(spark, tables_dir).scores)


def transaction_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each transaction's amount is for its holder and category."""
    return outlook.transaction_anomaly_scores(load_chain(spark, tables_dir).staged)


# ---- learned models --------------------------------------------------------------------------

def stress_period_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: the probability that it falls into a stress period of its holder."""
    return learned.stress_period_classifier(load_chain(spark, tables_dir).staged)


def cohort_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder: the cohort that its transactions suggest, to check and fill the stored one."""
    pipe = load_chain(spark, tables_dir)
    return learned.cohort_classifier(pipe.curated, pipe.holders)


def user_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per holder: its behavioural segment, with the monthly habits it was placed by."""
    return learned.user_behaviour_clusters(load_chain(spark, tables_dir).signals)
