"""Storage of releases: freed when nobody needs it, and laid out so that a lookup opens one bucket."""

import os
import uuid
from datetime import timedelta

import pytest

from postal_spark.operators import unify
from postal_spark.operators.lookup import lookup_cep, lookup_requested
from postal_spark.plans import load as loads
from postal_spark.plans.publish import CatalogPublisher
from postal_spark.release import Release, SourceTable
from postal_spark.schema import UNIFIED

from .test_unify_golden import golden_release


@pytest.fixture()
def place(tmp_path):
    return f"store_{uuid.uuid4().hex[:8]}", str(tmp_path / "db")


def _folders(place):
    return sorted(n.split("__release_")[0] for n in os.listdir(place[1]))


def test_storage_of_dropped_and_refused_releases_is_freed(spark, place):
    publisher = CatalogPublisher(spark, *place, keep_for=timedelta(0))
    release = golden_release(spark)
    spark.range(1).write.saveAsTable(f"{place[0]}.bystander")
    loads.load_release(spark, release, publisher, "cep-tables")
    assert len(_folders(place)) == 8
    # Another session on the same catalog drops what this one stored.
    other = CatalogPublisher(spark.newSession(), *place, keep_for=timedelta(0))
    assert loads.load_release(other.spark, release, other).published
    assert _folders(place) == ["bystander", UNIFIED]
    twice = SourceTable("log_cpc", release.df("log_cpc").unionByName(release.df("log_cpc")))
    assert not loads.load_release(spark, Release(dict(release) | {"log_cpc": twice}), publisher).published
    assert _folders(place) == ["bystander", UNIFIED]
    assert publisher.present_tables() == {"bystander": 1, UNIFIED: 11}


def test_a_running_reader_finishes_on_its_release(spark, place):
    publisher = CatalogPublisher(spark, *place, keep_for=timedelta(0))
    unified = unify.unified_ceps(golden_release(spark))
    loads.refresh(publisher, {UNIFIED: unified.filter("uf = 'SP'")})
    before = publisher.visible_rows(UNIFIED)
    with publisher.reading(UNIFIED) as rows:
        loads.refresh(publisher, {UNIFIED: unified})
        assert publisher.visible_rows(UNIFIED) == 11 > before == rows.count()
        assert _folders(place) == [UNIFIED] * 2
    publisher.free_unused()
    assert _folders(place) == [UNIFIED] and publisher.visible_rows(UNIFIED) == 11


def test_readers_of_the_views_have_time_to_finish(spark, place):
    publisher = CatalogPublisher(spark, *place, keep_for=timedelta(hours=1))
    unified = unify.unified_ceps(golden_release(spark))
    loads.refresh(publisher, {UNIFIED: unified.limit(1)})
    old = spark.table(f"{place[0]}.{UNIFIED}")
    loads.refresh(publisher, {UNIFIED: unified})
    assert old.count() == 1 and spark.table(f"{place[0]}.{UNIFIED}").count() == 11


def test_a_lookup_opens_one_bucket_and_a_batch_moves_no_stored_row(spark, place):
    publisher = CatalogPublisher(spark, *place)
    loads.refresh(publisher, {UNIFIED: unify.unified_ceps(golden_release(spark))})
    stored = spark.table(f"{place[0]}.{UNIFIED}")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    # Scans name the buckets they open only where the planner keeps buckets apart.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        assert "SelectedBucketsCount: 1 out of 8" in plan(lookup_cep(stored, "01000-331"))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    # Made-up lookups: one hit in two spellings, one miss, and texts that hold no CEP.
    lookups = spark.createDataFrame([("01000-331",), ("01000331",), ("99999-999",), (None,), ("  ",)], "cep_text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup_requested(lookups, stored)
        moved = plan(found).count("Exchange hashpartitioning")
        assert {r["cep"]: (r["found"], r["uf"]) for r in found.collect()} == {"01000331": (True, "SP"), "99999999": (False, None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert moved == 1
