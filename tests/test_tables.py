"""Every file of a table must have the declared columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from walletscope.sources.tables import (
    FACT_SCHEMA, SCENARIO_SCHEMA, SchemaMismatch, _rows_lacking, read_declared)


def test_one_incomplete_or_changed_file_of_many(spark, sf_dir, tmp_path):
    for name, schema, column in (("fact_transaction_2019", FACT_SCHEMA, "charged_amount"), ("dim_scenario", SCENARIO_SCHEMA, "category")):
        table = pq.read_table(f"{sf_dir}/{name}.parquet")
        folder = tmp_path / name
        folder.mkdir()
        for i in range(3):
            pq.write_table(table, str(folder / f"part-{i}.parquet"))
        assert read_declared(spark, str(folder), schema).count() == 3 * table.num_rows
        pq.write_table(table.drop_columns([column]), str(folder / "part-8.parquet"))
        with pytest.raises(SchemaMismatch, match="part-[08]"):
            read_declared(spark, str(folder), schema)
        at = table.schema.get_field_index(column)
        changed = table.set_column(at, column, pa.array([1.5] * table.num_rows))
        pq.write_table(changed, str(folder / "part-8.parquet"))
        with pytest.raises(SchemaMismatch, match="part-8|declared"):
            read_declared(spark, str(folder), schema)


def test_complete_files_are_checked_without_reading_their_numbers(spark, sf_dir, tmp_path):
    table = pq.read_table(f"{sf_dir}/fact_transaction_2019.parquet")
    for i in range(2):
        pq.write_table(table, str(tmp_path / f"part-{i}.parquet"))
    numbers = [f for f in FACT_SCHEMA if f.name != "transaction_time"]
    plan = _rows_lacking(spark, str(tmp_path), numbers)._jdf.queryExecution().executedPlan()
    assert len(plan.executeCollect()) == 0
    assert plan.collectLeaves().head().metrics().get("numOutputRows").get().value() == 0
    pq.write_table(table.drop_columns(["transaction_time"]), str(tmp_path / "part-2.parquet"))
    with pytest.raises(SchemaMismatch, match="part-2"):
        read_declared(spark, str(tmp_path), FACT_SCHEMA)
