"""Plan shape, partitioning independence, laws and approximate accuracy."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest

from tests.compare import duck, rows_of
from waterledger.jobs import accounts, billing, classification, inventory, profiles, retrofit, services
from waterledger.jobs.chain import InventoryChain
from waterledger.plans import usage
from waterledger.sources.tables import read_table
from waterledger.sources.workspace import Workspace

PURE_QUERIES = [
    inventory.service_inventory, inventory.archive_min_dates, inventory.date_history, inventory.join_fanout_report,
    retrofit.flat_rate_spans, retrofit.last_unmetered_class, retrofit.service_retrofit_month, retrofit.meter_history,
    billing.bill_charge_summary, billing.block_usage, billing.work_order_charges, accounts.top_customers,
    profiles.class_usage_trend, profiles.premise_monthly_usage, profiles.skewed_key_report,
    profiles.header_column_profile, profiles.system_overlap_months, profiles.approx_usage_quantiles,
]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", PURE_QUERIES, ids=[j.__name__ for j in PURE_QUERIES])
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_month_range_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(profiles.premise_monthly_usage(spark, small_dir))
    assert "GreaterThanOrEqual(rym,201601)" in text and "LessThanOrEqual(rym,202012)" in text
    scan = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert scan.strip() == "ReadSchema: struct<prm:bigint,mtr:string,rym:int,tot_use:decimal(18,3)>"


@pytest.mark.parametrize("job", [services.subdivision_water_use, profiles.class_usage_trend])
def test_ledger_rows_are_told_apart_without_shuffling_all_columns(spark, small_dir, job):
    lines = plan_text(job(spark, small_dir)).splitlines()
    # An exchange lists its columns in the line below its name.
    moved = [after for line, after in zip(lines, lines[1:]) if line.endswith(") Exchange")]
    assert any("_fp1#" in columns for columns in moved)
    assert not any(f"{unused}#" in columns for columns in moved for unused in ("act", "cus", "mtr", "bld", "t1_use"))


def test_charge_summary_filters_reach_both_scans(spark, small_dir):
    text = plan_text(billing.bill_charge_summary(spark, small_dir))
    assert "EqualTo(cihis_code,99)" in text
    assert "In(cihis_type_code" in text


@pytest.mark.parametrize("job", [billing.bill_charge_summary, retrofit.last_unmetered_class,
                                 profiles.class_usage_trend, classification.lead_status_counts])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(job(spark, odd_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(job(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_inventory_split_conserves_rows(spark, odd_dir):
    chain = InventoryChain(spark, odd_dir, job="test_split")
    total = chain.inventory.count()
    assert chain.active.count() + chain.retired.count() == total
    counts = classification.lead_status_counts(spark, odd_dir).collect()
    assert abs(sum(r["share"] for r in counts) - 1.0) < 1e-9
    assert sum(r["n"] for r in counts) == classification.lead_inventory(spark, odd_dir).count()


def test_approximate_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r["rym"]: r for r in profiles.approx_billed_premises(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT rym, count(DISTINCT prm), count(DISTINCT srvcid) FROM ledger GROUP BY rym").fetchall()
    assert len(est) == len(exact)
    for rym, n_prm, n_srv in exact:
        assert abs(est[rym]["est_prm"] - n_prm) <= 0.05 * n_prm
        assert abs(est[rym]["est_srvcid"] - n_srv) <= 0.05 * n_srv


def test_approximate_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["rclass"]: r for r in profiles.approx_usage_quantiles(spark, folder).collect()}
    con = duck(folder)
    values = con.execute(
        "SELECT rclass, list(CAST(tot_use AS DOUBLE) ORDER BY tot_use) FROM ledger "
        "WHERE rclass IN ('COM','FSPR','GMWD','GMWS','GOV','IWSC','LVS','MIS','MISD','MISG','MMWD','MMWS',"
        "'NPST','NPSU','RMWD','RMWG','RMWS','TMWA') AND rym BETWEEN 201601 AND 202012 AND rym % 100 BETWEEN 1 AND 12 "
        "AND tot_use IS NOT NULL GROUP BY rclass").fetchall()
    assert set(got) == {c for c, _ in values}
    for rclass, vals in values:
        n = len(vals)
        assert got[rclass]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            ranks = [i for i, v in enumerate(vals) if v == got[rclass][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_master_roots_on_odd_accounts(spark, odd_dir):
    acct = read_table(spark, odd_dir, "fwacmas").select("wacm_cust", "wacm_master").collect()
    parent = {r["wacm_cust"]: r["wacm_master"] for r in acct}

    def root(start):
        path, seen = [start], {start: 0}
        while True:
            p = parent[path[-1]]
            if p is None or p == path[-1] or p not in parent:
                return path[-1], len(path) - 1
            if p in seen:
                low = min(path[seen[p]:])
                return low, path.index(low)
            seen[p] = len(path)
            path.append(p)

    got = {r["wacm_cust"]: (r["root_cust"], r["depth"]) for r in accounts.master_account_roots(spark, odd_dir).collect()}
    assert got == {c: root(c) for c in parent}


def test_top_customers_rank_nulls_first(spark, odd_dir):
    rows = accounts.top_customers(spark, odd_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    totals = [r["total_profit_month"] for r in rows]
    nulls = [t for t in totals if t is None]
    assert totals[: len(nulls)] == nulls
    rest = totals[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_retrofit_stage_plan_has_no_pairs_or_python(spark, small_dir):
    from waterledger.plans import archive, inventory as inv_plans, retrofit as retro_plans
    from waterledger.sources.tables import Tables

    t = Tables(spark, small_dir)
    inv = inv_plans.build_inventory(t.uprm, t.uprmaddr, t.uservice)
    history = retro_plans.retrofit_history(
        inv_plans.active_part(inv), archive.date_history(t.scisban, t.bhall),
        retro_plans.ledger_spans(t.ledger), inv_plans.retired_part(inv),
    )
    text = plan_text(history)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text
    assert "Window" in text and "ReadSchema: struct<prm:bigint,srvcid:bigint,utl:string" in text


def test_billing_gaps_across_year_ends_and_repeats(spark):
    from waterledger.plans.profiles import billing_gaps

    rows = (
        [(1, 201911), (1, 202002), (1, 202002), (1, 202003), (1, 202007)]  # two gaps, one repeated month
        + [(2, 201913), (2, 201801)]  # an invalid month is not a billed month
        + [(3, 202001)] * 5000  # a hot service billed in one month only
    )
    ledger = spark.createDataFrame(rows, "srvcid long, rym int")
    got = sorted(map(tuple, billing_gaps(ledger).collect()))
    assert got == [(1, 201912, 202001, 2), (1, 202004, 202006, 3)]


def test_reports_reuse_a_finished_run(spark, small_dir, monkeypatch):
    reports = [
        classification.residential_split, classification.archive_presence_status, classification.date_history_status,
        classification.inventory_stage_counts, retrofit.inventory_duplicates,
    ]
    run = f"reuse-{uuid.uuid4().hex}"
    classification.lead_inventory(spark, small_dir, run_id=run)

    def rebuilt(self, df, name, *args, **kwargs):
        raise AssertionError(f"{name} is built again")

    monkeypatch.setattr(Workspace, "write", rebuilt)
    for report in reports:
        assert report(spark, small_dir, run_id=run).count() >= 0


def test_overlap_months_skip_other_months_in_both_scans(spark, small_dir):
    plan = plan_text(profiles.system_overlap_months(spark, small_dir))
    assert "GreaterThanOrEqual(rym,202101)" in plan and "LessThanOrEqual(rym,202112)" in plan
    assert "GreaterThanOrEqual(cihis_date,20210100)" in plan and "LessThanOrEqual(cihis_date,20211299)" in plan


def test_usage_report_scans_the_ledger_twice(spark, small_dir):
    ledger = read_table(spark, small_dir, "ledger")
    premises = ledger.selectExpr("prm * 10000 AS enquesta_p", "'a' AS study_group").distinct()
    cohort = usage.prepare_cohort(premises)
    plan = plan_text(usage.usage_report(usage.annual_usage(cohort, ledger.alias("l")), cohort, ledger), "simple")
    # The cohort of this test is itself read from the ledger, with the premise number alone.
    assert len([line for line in plan.splitlines() if "FileScan" in line and "srvcid" in line]) == 1
    assert len([line for line in plan.splitlines() if "FileScan" in line and "tot_use" in line]) == 1
