"""Every query that has a DuckDB statement returns the same rows as it, on the
regular sample and on the sample with nulls, repeated rows and repeated keys."""

import os

import pytest

from cohortlens import queries as Q
from cohortlens.plans import model as M
from cohortlens.plans import panel as P
from cohortlens.plans import periods as PR
from cohortlens.plans import profile as PF
from cohortlens.plans import quality as QL
from cohortlens.plans import reports as R
from cohortlens.plans import segments as SG

from .compare import assert_same_rows, duckdb_rows
from .conftest import data_root

CASES = {
    "panel_scan": (Q.panel_scan, P.PANEL_SCAN_SQL),
    "panel_conflicts": (Q.panel_conflicts, P.PANEL_CONFLICTS_SQL),
    "baseline_rows": (Q.baseline_rows, P.BASELINE_ROWS_SQL),
    "encode_codes": (Q.encode_codes, P.ENCODE_CODES_SQL),
    "code_quarantine": (Q.code_quarantine, P.CODE_QUARANTINE_SQL),
    "dq_domains": (Q.dq_domains, P.DQ_DOMAINS_SQL),
    "dq_violations": (Q.dq_violations, P.DQ_VIOLATIONS_SQL),
    "dim_development_level": (Q.dim_development_level, M.DIM_DEVELOPMENT_LEVEL_SQL),
    "dim_country": (Q.dim_country, M.DIM_COUNTRY_SQL),
    "dim_device": (Q.dim_device, M.DIM_DEVICE_SQL),
    "dim_field": (Q.dim_field, M.DIM_FIELD_SQL),
    "dim_nationality": (Q.dim_nationality, M.DIM_NATIONALITY_SQL),
    "dim_period": (Q.dim_period, M.DIM_PERIOD_SQL),
    "dim_university": (Q.dim_university, M.DIM_UNIVERSITY_SQL),
    "assessment_ids": (Q.assessment_ids, M.ASSESSMENT_IDS_SQL),
    "sub_adult": (Q.sub_adult, M.SUB_ADULT_SQL),
    "sub_minor": (Q.sub_minor, M.SUB_MINOR_SQL),
    "dim_user": (Q.dim_user, M.DIM_USER_SQL),
    "dq_complete_panel": (Q.dq_complete_panel, QL.DQ_COMPLETE_PANEL_SQL),
    "dq_keys": (Q.dq_keys, QL.DQ_KEYS_SQL),
    "dq_foreign_keys": (Q.dq_foreign_keys, QL.DQ_FOREIGN_KEYS_SQL),
    "dq_unique": (Q.dq_unique, QL.DQ_UNIQUE_SQL),
    "risk_profile": (Q.risk_profile, PF.RISK_PROFILE_SQL),
    "pseudonyms": (Q.pseudonyms, PF.PSEUDONYMS_SQL),
    "trend": (Q.trend, R.TREND_SQL),
    "trend_delta": (Q.trend_delta, R.TREND_DELTA_SQL),
    "country_alerts": (Q.country_alerts, R.COUNTRY_ALERTS_SQL),
    "university_priority": (Q.university_priority, R.UNIVERSITY_PRIORITY_SQL),
    "field_heatmap": (Q.field_heatmap, R.FIELD_HEATMAP_SQL),
    "worst_field": (Q.worst_field, R.WORST_FIELD_SQL),
    "intervention_matrix": (Q.intervention_matrix, R.INTERVENTION_MATRIX_SQL),
    "wellbeing_by_period": (Q.wellbeing_by_period, PR.WELLBEING_BY_PERIOD_SQL),
    "risk_crosstab": (Q.risk_crosstab, PR.RISK_CROSSTAB_SQL),
    "university_ytd": (Q.university_ytd, PR.UNIVERSITY_YTD_SQL),
    "metric_qtd": (Q.metric_qtd, PR.METRIC_QTD_SQL),
    "metric_mtd": (Q.metric_mtd, PR.METRIC_MTD_SQL),
    "university_executive_view": (Q.university_executive_view, PR.UNIVERSITY_EXECUTIVE_VIEW_SQL),
    "risk_quartiles": (Q.risk_quartiles, SG.RISK_QUARTILES_SQL),
    "risk_percent_rank": (Q.risk_percent_rank, SG.RISK_PERCENT_RANK_SQL),
}

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    path = _folder(folder)
    got = query(spark, path).collect()
    assert_same_rows(got, duckdb_rows(path, sql))
