"""Publishing relations under lasting names, and answering questions from them."""

import pytest

from helpers import canonical
from skyledger.plans import publication, silver
from skyledger.schemas import GOLD_TABLES


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    spark.sql("CREATE SCHEMA IF NOT EXISTS gold")
    spark.sql("CREATE OR REPLACE VIEW gold.of_others AS SELECT 1 AS x")
    root = str(tmp_path_factory.mktemp("warehouse"))
    first = publication.publish_warehouse_tables(spark, small_dir, root).collect()
    again = publication.publish_warehouse_tables(spark, small_dir, root).collect()
    return first, again


def test_every_relation_is_listed_once_and_a_rerun_changes_nothing(published):
    first, again = published
    assert sorted(first) == sorted(again)
    assert len(first) == 16 and all(r.row_count > 0 for r in first)
    assert {r.relation_name for r in first if r.schema_name == "gold"} == set(GOLD_TABLES)


def test_a_new_session_reads_the_relations(spark, published):
    other = spark.newSession()
    for row in published[0]:
        assert other.table(f"{row.schema_name}.{row.relation_name}").count() == row.row_count
    assert other.table("gold.of_others").count() == 1


@pytest.mark.parametrize(
    "view, job",
    [
        ("stg_flights", silver.stage_flights),
        ("stg_flights_completed", silver.completed_flights),
        ("stg_flights_cancelled_diverted", silver.disrupted_flights),
        ("stg_airports", silver.stage_airports),
        ("stg_carriers", silver.stage_carriers),
    ],
)
def test_views_show_the_staged_rows(spark, small_dir, published, view, job):
    got, want = spark.table(f"silver.{view}"), job(spark, small_dir)
    assert got.dtypes == want.dtypes
    assert canonical(got.collect()) == canonical(want.collect())


def test_a_failed_build_leaves_the_names_alone(spark, small_dir, published, monkeypatch):
    def fail(*args):
        raise RuntimeError("stopped")

    before = {r.relation_name: r.row_count for r in published[0]}
    monkeypatch.setattr(publication, "rebuild", fail)
    with pytest.raises(RuntimeError):
        publication.publish_warehouse_tables(spark, small_dir)
    assert spark.table("gold.fct_flights").count() == before["fct_flights"]
