"""Every query with reference SQL returns what its SQL states, on the
smallest extract and on the extract with nulls, repeats and duplicated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from waterledger.jobs import (
    accounts, billing, classification, follow_up, inventory, ledger, profiles, reconciliation, retrofit, services,
)

CASES = [
    (inventory.eligible_premises, inventory.ELIGIBLE_PREMISES_SQL),
    (inventory.premise_addresses, inventory.PREMISE_ADDRESSES_SQL),
    (inventory.service_inventory, inventory.SERVICE_INVENTORY_SQL),
    (inventory.base_inventory, inventory.BASE_INVENTORY_SQL),
    (inventory.archive_min_dates, inventory.ARCHIVE_MIN_DATES_SQL),
    (inventory.date_history, inventory.DATE_HISTORY_SQL),
    (inventory.archive_date_repair, inventory.ARCHIVE_DATE_REPAIR_SQL),
    (inventory.early_lead_screen, inventory.EARLY_LEAD_SCREEN_SQL),
    (inventory.early_lead_counts, inventory.EARLY_LEAD_COUNTS_SQL),
    (inventory.early_flag_totals, inventory.EARLY_FLAG_TOTALS_SQL),
    (inventory.oldest_known_start, inventory.OLDEST_KNOWN_START_SQL),
    (inventory.premise_key_validation, inventory.PREMISE_KEY_VALIDATION_SQL),
    (inventory.large_pipe_flags, inventory.LARGE_PIPE_FLAGS_SQL),
    (inventory.join_fanout_report, inventory.JOIN_FANOUT_REPORT_SQL),
    (inventory.service_address_dimension, inventory.SERVICE_ADDRESS_DIMENSION_SQL),
    (retrofit.flat_rate_spans, retrofit.FLAT_RATE_SPANS_SQL),
    (retrofit.metered_spans, retrofit.METERED_SPANS_SQL),
    (retrofit.premise_billing_range, retrofit.PREMISE_BILLING_RANGE_SQL),
    (retrofit.last_flat_rate, retrofit.LAST_FLAT_RATE_SQL),
    (retrofit.first_metered_rate, retrofit.FIRST_METERED_RATE_SQL),
    (retrofit.last_unmetered_class, retrofit.LAST_UNMETERED_CLASS_SQL),
    (retrofit.latest_retired_service, retrofit.LATEST_RETIRED_SERVICE_SQL),
    (retrofit.retrofit_history, retrofit.RETROFIT_HISTORY_SQL),
    (retrofit.inventory_duplicates, retrofit.INVENTORY_DUPLICATES_SQL),
    (retrofit.inventory_duplicate_rows, retrofit.INVENTORY_DUPLICATE_ROWS_SQL),
    (retrofit.service_retrofit_month, retrofit.SERVICE_RETROFIT_MONTH_SQL),
    (retrofit.meter_history, retrofit.METER_HISTORY_SQL),
    (retrofit.service_meter_changes, retrofit.SERVICE_METER_CHANGES_SQL),
    (profiles.premise_usage_anomalies, profiles.PREMISE_USAGE_ANOMALIES_SQL),
    (profiles.billing_gaps, profiles.BILLING_GAPS_SQL),
    (classification.residential_split, classification.RESIDENTIAL_SPLIT_SQL),
    (classification.archive_presence_status, classification.ARCHIVE_PRESENCE_STATUS_SQL),
    (classification.date_history_status, classification.DATE_HISTORY_STATUS_SQL),
    (classification.retrofit_status, classification.RETROFIT_STATUS_SQL),
    (classification.lead_inventory, classification.LEAD_INVENTORY_SQL),
    (classification.lead_inventory_documented, classification.LEAD_INVENTORY_DOCUMENTED_SQL),
    (classification.lead_status_counts, classification.LEAD_STATUS_COUNTS_SQL),
    (classification.classification_reconciliation, classification.CLASSIFICATION_RECONCILIATION_SQL),
    (classification.inventory_stage_counts, classification.INVENTORY_STAGE_COUNTS_SQL),
    (billing.rate_lookup, billing.RATE_LOOKUP_SQL),
    (billing.rate_utility_types, billing.RATE_UTILITY_TYPES_SQL),
    (billing.bill_charge_summary, billing.BILL_CHARGE_SUMMARY_SQL),
    (billing.tier_pivot, billing.TIER_PIVOT_SQL),
    (billing.block_usage, billing.BLOCK_USAGE_SQL),
    (billing.billing_transactions, billing.BILLING_TRANSACTIONS_SQL),
    (billing.charge_line_dates, billing.CHARGE_LINE_DATES_SQL),
    (billing.charge_line_orphans, billing.CHARGE_LINE_ORPHANS_SQL),
    (billing.work_order_charges, billing.WORK_ORDER_CHARGES_SQL),
    (accounts.customer_revenue, accounts.CUSTOMER_REVENUE_SQL),
    (accounts.top_customers, accounts.TOP_CUSTOMERS_SQL),
    (accounts.premise_start_dates, accounts.PREMISE_START_DATES_SQL),
    (accounts.current_premise_mapping, accounts.CURRENT_PREMISE_MAPPING_SQL),
    (profiles.rclass_domain, profiles.RCLASS_DOMAIN_SQL),
    (profiles.ledger_duplicates, profiles.LEDGER_DUPLICATES_SQL),
    (profiles.header_cis_frequency, profiles.HEADER_CIS_FREQUENCY_SQL),
    (profiles.header_column_profile, profiles.HEADER_COLUMN_PROFILE_SQL),
    (profiles.table_key_uniqueness, profiles.TABLE_KEY_UNIQUENESS_SQL),
    (profiles.skewed_key_report, profiles.SKEWED_KEY_REPORT_SQL),
    (profiles.cycle_billing_totals, profiles.CYCLE_BILLING_TOTALS_SQL),
    (profiles.system_overlap_months, profiles.SYSTEM_OVERLAP_MONTHS_SQL),
    (profiles.class_usage_trend, profiles.CLASS_USAGE_TREND_SQL),
    (profiles.premise_monthly_usage, profiles.PREMISE_MONTHLY_USAGE_SQL),
    (profiles.ledger_distinct_counts, profiles.LEDGER_DISTINCT_COUNTS_SQL),
    (profiles.ledger_period, profiles.LEDGER_PERIOD_SQL),
    (retrofit.meter_switches, retrofit.METER_SWITCHES_SQL),
    (inventory.start_date_agreement, inventory.START_DATE_AGREEMENT_SQL),
    (ledger.ledger_month_load, ledger.LEDGER_MONTH_LOAD_SQL),
    (ledger.ledger_stream_monthly_usage, ledger.LEDGER_STREAM_MONTHLY_USAGE_SQL),
    (inventory.inventory_archive_services, inventory.INVENTORY_ARCHIVE_SERVICES_SQL),
    (inventory.archive_premise_groups, inventory.ARCHIVE_PREMISE_GROUPS_SQL),
    (inventory.duplicate_service_rows, inventory.DUPLICATE_SERVICE_ROWS_SQL),
    (follow_up.lead_notice_mailing, follow_up.LEAD_NOTICE_MAILING_SQL),
    (follow_up.subdivision_lead_summary, follow_up.SUBDIVISION_LEAD_SUMMARY_SQL),
    (follow_up.nearby_lead_evidence, follow_up.NEARBY_LEAD_EVIDENCE_SQL),
    (follow_up.service_replacements, follow_up.SERVICE_REPLACEMENTS_SQL),
    (reconciliation.billed_read_reconciliation, reconciliation.BILLED_READ_RECONCILIATION_SQL),
    (reconciliation.charge_read_periods, reconciliation.CHARGE_READ_PERIODS_SQL),
    (reconciliation.premise_billing_continuity, reconciliation.PREMISE_BILLING_CONTINUITY_SQL),
    (reconciliation.meter_read_sessions, reconciliation.METER_READ_SESSIONS_SQL),
    (services.active_services_by_period, services.ACTIVE_SERVICES_BY_PERIOD_SQL),
    (services.retrofit_survival, services.RETROFIT_SURVIVAL_SQL),
    (services.subdivision_water_use, services.SUBDIVISION_WATER_USE_SQL),
    (services.usage_trend_refresh, services.USAGE_TREND_REFRESH_SQL),
]


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, extract, job, sql):
    folder = f"{data_dir}/{extract}"
    assert_same(job(spark, folder), duck(folder), sql)
