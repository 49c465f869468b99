"""Physical plans: built-in expressions only, no nested-loop joins, filters and
column pruning pushed to the Parquet scans."""

import pytest

from postal_spark.jobs import integrity, lookups, reading, unification

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df, table: str) -> int:
    """How often the plan reads the Parquet copy of ``table``."""
    return sum("FileScan parquet" in line and f"{table}.parquet" in line for line in _plan(df).splitlines())


@pytest.mark.parametrize(
    "job",
    [
        unification.unified_ceps,
        lookups.lookup_ceps_batch,
        lookups.lookup_misses,
        lookups.top_requested_ceps,
        integrity.check_release,
        reading.read_number_sections,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_and_no_loop_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in LOOP_JOINS), plan


def test_raw_file_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reading.read_number_sections(spark, sf001))
    assert "EqualTo(file_name,LOG_NUM_SEC.TXT)" in plan


def test_street_branch_reads_only_needed_columns(spark, sf001):
    plan = _plan(unification.street_ceps(spark, sf001))
    scans = [line for line in plan.splitlines() if "log_logradouro.parquet" in line]
    assert scans
    for line in scans:
        assert "log_complemento" not in line and "log_no_abrev" not in line and "bai_nu_fim" not in line


def test_big_tables_are_read_once(spark, sf001):
    assert _scans(unification.street_ceps(spark, sf001), "log_logradouro") == 1
    assert _scans(unification.large_user_ceps(spark, sf001), "log_grande_usuario") == 1
    assert _scans(lookups.lookup_ceps_batch(spark, sf001), "cep_lookups") == 1


def test_eligible_units_are_those_of_the_unified_table(spark, sf001):
    eligible = unification.filter_eligible(spark, sf001)
    for branch, rows in (
        ("postal_unit", unification.postal_unit_ceps(spark, sf001)),
        ("locality", unification.locality_ceps(spark, sf001)),
        ("district", unification.district_ceps(spark, sf001)),
    ):
        assert eligible.filter(eligible.branch == branch).count() == rows.count()
    assert eligible.filter("(branch IS NULL) = (excluded_by IS NULL)").isEmpty()


def test_large_user_and_lookup_scans_are_pruned(spark, sf001):
    plan = _plan(unification.large_user_ceps(spark, sf001))
    users = [line for line in plan.splitlines() if "log_grande_usuario.parquet" in line]
    assert users and all("gru_no_abrev" not in line and "log_nu" not in line for line in users)
    plan = _plan(lookups.lookup_misses(spark, sf001))
    scans = [line for line in plan.splitlines() if "cep_lookups.parquet" in line]
    assert scans and all("received_at" not in line and "channel" not in line for line in scans)


def test_release_check_reads_each_source_once(spark, sf001):
    checked = integrity.check_release(spark, sf001)
    unified = unification.unified_ceps(spark, sf001)
    assert _scans(checked, "release_lines") == 1
    for table in ("log_localidade", "log_bairro", "log_logradouro", "log_cpc", "log_grande_usuario", "log_unid_oper"):
        assert _scans(checked, table) <= _scans(unified, table) + 1
