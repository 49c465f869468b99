"""Each job against its reference SQL, run on DuckDB over the same staged tables."""

import os

import duckdb
import pytest

from postal_spark.jobs import integrity, loading, lookups, reading, unification

from .compare import as_multiset, diff

TABLES = (
    "log_localidade",
    "log_bairro",
    "log_logradouro",
    "log_cpc",
    "log_grande_usuario",
    "log_unid_oper",
    "log_faixa_uf",
    "ect_pais",
    "release_lines",
    "cep_lookups",
)

CASES = [
    ("street_ceps", unification.street_ceps, unification.STREET_CEPS_SQL),
    ("locality_ceps", unification.locality_ceps, unification.LOCALITY_CEPS_SQL),
    ("district_ceps", unification.district_ceps, unification.DISTRICT_CEPS_SQL),
    ("community_box_ceps", unification.community_box_ceps, unification.COMMUNITY_BOX_CEPS_SQL),
    ("large_user_ceps", unification.large_user_ceps, unification.LARGE_USER_CEPS_SQL),
    ("postal_unit_ceps", unification.postal_unit_ceps, unification.POSTAL_UNIT_CEPS_SQL),
    ("unified_ceps", unification.unified_ceps, unification.UNIFIED_CEPS_SQL),
    ("branch_counts", unification.branch_counts, unification.BRANCH_COUNTS_SQL),
    ("effective_municipality", unification.effective_municipality, unification.EFFECTIVE_MUNICIPALITY_SQL),
    ("join_parent", unification.join_parent, unification.JOIN_PARENT_SQL),
    ("read_localities", reading.read_localities, reading.READ_LOCALITIES_SQL),
    ("read_streets", reading.read_streets, reading.READ_STREETS_SQL),
    ("read_large_users", reading.read_large_users, reading.READ_LARGE_USERS_SQL),
    ("normalize_cep", reading.normalize_cep, reading.NORMALIZE_CEP_SQL),
    ("lookup_misses", lookups.lookup_misses, lookups.LOOKUP_MISSES_SQL),
    ("top_requested_ceps", lookups.top_requested_ceps, lookups.TOP_REQUESTED_CEPS_SQL),
    ("lookup_hits_by_state", lookups.lookup_hits_by_state, lookups.LOOKUP_HITS_BY_STATE_SQL),
    ("unified_counts_by_state", lookups.unified_counts_by_state, lookups.UNIFIED_COUNTS_BY_STATE_SQL),
    ("lookup_ceps_batch", lookups.lookup_ceps_batch, lookups.LOOKUP_CEPS_BATCH_SQL),
    ("read_neighbourhoods", reading.read_neighbourhoods, reading.READ_NEIGHBOURHOODS_SQL),
    ("read_community_boxes", reading.read_community_boxes, reading.READ_COMMUNITY_BOXES_SQL),
    ("read_postal_units", reading.read_postal_units, reading.READ_POSTAL_UNITS_SQL),
    ("read_state_ranges", reading.read_state_ranges, reading.READ_STATE_RANGES_SQL),
    ("read_countries", reading.read_countries, reading.READ_COUNTRIES_SQL),
    ("read_locality_variants", reading.read_locality_variants, reading.READ_LOCALITY_VARIANTS_SQL),
    ("read_locality_ranges", reading.read_locality_ranges, reading.READ_LOCALITY_RANGES_SQL),
    ("read_neighbourhood_variants", reading.read_neighbourhood_variants, reading.READ_NEIGHBOURHOOD_VARIANTS_SQL),
    ("read_neighbourhood_ranges", reading.read_neighbourhood_ranges, reading.READ_NEIGHBOURHOOD_RANGES_SQL),
    ("read_box_ranges", reading.read_box_ranges, reading.READ_BOX_RANGES_SQL),
    ("read_street_variants", reading.read_street_variants, reading.READ_STREET_VARIANTS_SQL),
    ("read_number_sections", reading.read_number_sections, reading.READ_NUMBER_SECTIONS_SQL),
    ("read_unit_box_ranges", reading.read_unit_box_ranges, reading.READ_UNIT_BOX_RANGES_SQL),
    ("clean_fields", reading.clean_fields, reading.CLEAN_FIELDS_SQL),
    ("decode_codes", reading.decode_codes, reading.DECODE_CODES_SQL),
    ("street_name", reading.street_name, reading.STREET_NAME_SQL),
    ("split_address", reading.split_address, reading.SPLIT_ADDRESS_SQL),
    ("hierarchy_order", unification.hierarchy_order, unification.HIERARCHY_ORDER_SQL),
    ("locality_cycles", unification.locality_cycles, unification.LOCALITY_CYCLES_SQL),
    ("check_unique", integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    ("check_not_null", integrity.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    ("check_lengths", integrity.check_lengths, integrity.CHECK_LENGTHS_SQL),
    ("check_domains", integrity.check_domains, integrity.CHECK_DOMAINS_SQL),
    ("check_unified_ceps", integrity.check_unified_ceps, integrity.CHECK_UNIFIED_CEPS_SQL),
    ("check_release", integrity.check_release, integrity.CHECK_RELEASE_SQL),
    ("quarantine_invalid_lines", integrity.quarantine_invalid_lines, integrity.QUARANTINE_INVALID_LINES_SQL),
    ("table_counts", loading.table_counts, loading.TABLE_COUNTS_SQL),
    ("join_dimensions", unification.join_dimensions, unification.JOIN_DIMENSIONS_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return _duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, duck_sf01, name, job, sql):
    got = job(spark, sf01).collect()
    want = duck_sf01.execute(sql).fetchall()
    assert as_multiset(got) == as_multiset(want), diff(got, want)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    got = job(spark, odd).collect()
    want = duck_odd.execute(sql).fetchall()
    assert as_multiset(got) == as_multiset(want), diff(got, want)
