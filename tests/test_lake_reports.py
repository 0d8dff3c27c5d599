"""Jobs read a lake in place of a folder of exports, and land each export once."""

import os

from crmlake.plans import common, ingest, opportunities
from crmlake.sources.lake import published, read_export


def files(root):
    return {os.path.join(at, name) for at, _, names in os.walk(root) for name in names}


def test_jobs_read_the_landed_lake(spark, sf, tmp_path):
    lake = str(tmp_path / "lake")
    ingest.ingest_opportunities(spark, sf, f"{lake}/{common.OPPORTUNITIES}")
    before = files(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    found = opportunities.lenient_int_fields_job(spark.newSession(), lake)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("ReadSchema: ")[1].split(">")[0].count(":") == len(found.columns)
    rows = sorted(map(tuple, found.collect()), key=str)
    assert files(spark.sparkContext.getCheckpointDir().removeprefix("file:")) == before
    assert rows == sorted(map(tuple, opportunities.lenient_int_fields_job(spark, sf).collect()), key=str)


def test_an_export_is_landed_once(spark, sf):
    first = common.landed(spark, sf, common.CONTACTS).inputFiles()
    assert common.landed(spark.newSession(), sf, common.CONTACTS).inputFiles() == first


def test_unfinished_landings_are_not_read(spark, tmp_path):
    path = str(tmp_path / "crm_users")
    spark.range(3).write.parquet(path)
    assert len(published(spark, path)) == 1 and read_export(spark, str(tmp_path), "crm_users").count() == 3
    os.remove(f"{path}/_SUCCESS")
    assert published(spark, path) == []
