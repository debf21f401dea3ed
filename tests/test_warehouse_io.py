"""Publishing: the newest manifest wins, a table may span folders, declarations are typed."""

from __future__ import annotations

from starloom.model import job_postings_model
from starloom.session import new_work_dir
from starloom.sources.warehouse import create_warehouse, publish, published_tables, read_table, warehouse_schemas


def test_newest_manifest_wins_and_tables_span_folders(spark):
    root = new_work_dir(spark, "publish-test")
    a, b, c = (f"{root}/data/{name}" for name in "abc")
    for path, values in ((a, [1, 2]), (b, [3]), (c, [4])):
        spark.createDataFrame([(v,) for v in values], "x long").write.parquet(path)
    publish(spark, root, {"t": a})
    assert published_tables(spark, root) == {"t": [a]}
    publish(spark, root, {"t": [a, b], "u": c})
    tables = published_tables(spark, root)
    assert tables == {"t": sorted([a, b]), "u": [c]}
    assert sorted(r.x for r in read_table(spark, tables["t"]).collect()) == [1, 2, 3]


def test_declared_tables_are_typed_and_keyed(spark):
    model = job_postings_model()
    declared = create_warehouse(spark, model, new_work_dir(spark, "declared"), database="declared_test")
    rows = {(r.table_name, r.column_name): r for r in declared.collect()}
    assert rows[("job_postings_fact", "job_key")].constraint == "primary key"
    assert rows[("job_postings_fact", "date_key")].constraint == "references posted_date_dim.date_posted_key"
    assert rows[("job_postings_fact", "salary_year_avg")].nullable
    assert rows[("job_postings_fact", "salary_year_avg")].data_type == "decimal(38,18)"
    assert not rows[("job_title_dim", "job_title_short")].nullable
    schemas = warehouse_schemas(model)
    assert len(schemas) == 9 and len(schemas["posted_date_dim"].fields) == 21
    assert spark.catalog.tableExists("declared_test.job_postings_fact")
