import pytest

from tessera.plans import providers as jobs
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (jobs.filter_specialty, jobs.FILTER_SPECIALTY_SQL),
    (jobs.filter_plan, jobs.FILTER_PLAN_SQL),
    (jobs.filter_bounding_box, jobs.FILTER_BOUNDING_BOX_SQL),
    (jobs.great_circle_distance, jobs.GREAT_CIRCLE_DISTANCE_SQL),
    (jobs.within_radius, jobs.WITHIN_RADIUS_SQL),
    (jobs.nearest_providers, jobs.NEAREST_PROVIDERS_SQL),
    (jobs.sql_nearest_providers, jobs.SQL_NEAREST_PROVIDERS_SQL),
    (jobs.member_lookup, jobs.MEMBER_LOOKUP_SQL),
    (jobs.sql_member_lookup, jobs.SQL_MEMBER_LOOKUP_SQL),
    (jobs.geocode_addresses, jobs.GEOCODE_ADDRESSES_SQL),
    (jobs.extract_specialty, jobs.EXTRACT_SPECIALTY_SQL),
    (jobs.extract_specialty_fuzzy, jobs.EXTRACT_SPECIALTY_FUZZY_SQL),
    (jobs.triage_requests, jobs.TRIAGE_REQUESTS_SQL),
    (jobs.nearest_providers_batch, jobs.NEAREST_PROVIDERS_BATCH_SQL),
    (jobs.coverage_gaps, jobs.COVERAGE_GAPS_SQL),
    (jobs.provider_referrals, jobs.PROVIDER_REFERRALS_SQL),
    (jobs.member_request_history, jobs.MEMBER_REQUEST_HISTORY_SQL),
    (jobs.members_by_district, jobs.MEMBERS_BY_DISTRICT_SQL),
    (jobs.sql_geocode_address, jobs.SQL_GEOCODE_ADDRESS_SQL),
    (jobs.sql_doctor_search_join, jobs.SQL_DOCTOR_SEARCH_JOIN_SQL),
    (jobs.unmet_search_demand, jobs.UNMET_SEARCH_DEMAND_SQL),
    (jobs.doctor_catchment, jobs.DOCTOR_CATCHMENT_SQL),
    (jobs.provider_supply_by_district, jobs.PROVIDER_SUPPLY_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_provider_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), duck(folder), sql)
