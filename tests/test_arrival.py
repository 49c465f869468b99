"""Releases landing in a folder are loaded once each, in arrival order."""

import os
import uuid

from postal_spark.plans.publish import CatalogPublisher
from postal_spark.schema import SOURCE_TABLES
from postal_spark.streaming.arrival import PROGRESS_DDL, start_load_on_arrival

from .test_publish import _full_release


def _write_release(spark, release, folder, raw=None, complete=True):
    """Write a release as '@'-joined Latin-1 text files under folder/Delimitado;
    ``raw`` gives file contents to write verbatim instead."""
    target = os.path.join(folder, "Delimitado")
    os.makedirs(target)
    for spec in SOURCE_TABLES:
        rows = release[spec.name].typed.select(*spec.column_names).collect()
        lines = ["@".join("" if v is None else str(v) for v in r) for r in rows]
        name = "LOG_LOGRADOURO_SP.TXT" if spec.name == "log_logradouro" else f"{spec.name.upper()}.TXT"
        data = (raw or {}).get(name, "\n".join(lines).encode("latin-1"))
        with open(os.path.join(target, name), "wb") as fh:
            fh.write(data)
    if complete:
        open(os.path.join(folder, "COMPLETE"), "wb").close()


def test_each_release_once_in_order(spark, tmp_path):
    landing, ckpt, progress = (str(tmp_path / n) for n in ("landing", "ckpt", "progress"))
    os.makedirs(landing)
    publisher = CatalogPublisher(spark, f"arr_{uuid.uuid4().hex[:8]}", str(tmp_path / "db"))

    def start():
        return start_load_on_arrival(spark, landing, publisher, ckpt, progress, "all")

    query = start()
    _write_release(spark, _full_release(spark, b"331@1@99@A"), os.path.join(landing, "r1"), complete=False)
    query.processAllAvailable()
    assert publisher.published_tables() == []
    open(os.path.join(landing, "r1", "COMPLETE"), "wb").close()
    query.processAllAvailable()
    assert publisher.visible_rows("cep_unificado") == 11
    first = publisher.current_release()

    query.stop()
    query = start()
    # The second release has a raw line with too few fields, so loading all tables
    # must not publish it.
    release = _full_release(spark, b"331@1@99@A")
    _write_release(spark, release, os.path.join(landing, "r2"), {"LOG_NUM_SEC.TXT": b"331@1@99"})
    query.processAllAvailable()
    query.stop()
    assert publisher.current_release() == first

    query = start()
    query.processAllAvailable()
    query.stop()
    log = spark.read.schema(PROGRESS_DDL).parquet(progress).collect()
    assert sorted((os.path.basename(r["folder"]), r["published"]) for r in log) == [("r1", True), ("r2", False)]
