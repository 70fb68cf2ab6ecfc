"""Tests for catalog table creation, schema validation, field lists and appends."""

import pytest
from pyspark.sql import functions as F

from feedsift.jobs.field_tables import write_fields
from feedsift.operators.fields import Field, project_fields
from feedsift.sinks.tables import SchemaMismatch, append_checked, append_table
from tests.support.builders import create_df
from tests.support.compare import collect_row_counts, collect_tuples
from tests.support.failures import reopen_in_new_catalog


@pytest.fixture
def rows(spark):
    return create_df(spark, [(1, "a"), (2, None)], "id int, name string")


def test_append_keeps_duplicates_and_matches_columns_by_name(database, rows):
    append_table(rows, database, "things")
    append_table(rows.select("name", "id"), database, "things")
    assert collect_row_counts(database.read("things")) == {(1, "a"): 2, (2, None): 2}


def test_checked_append_ignores_nullability(database, rows):
    assert append_checked(rows.fillna(""), database, "things") == "created"
    assert append_checked(rows, database, "things") == "appended"
    assert database.read("things").count() == 4


@pytest.mark.parametrize(
    "columns",
    [
        ["name", "id"],
        ["id"],
        ["id", "name", "1 AS more"],
        ["bigint(id)", "name"],
        ["id", "name n"],
    ],
)
def test_checked_append_rejects_mismatch_and_reports_both_schemas(
    database, rows, columns
):
    append_checked(rows, database, "things")
    with pytest.raises(
        SchemaMismatch, match=r"has \(`id` int, `name` string\) but was offered \("
    ):
        append_checked(rows.selectExpr(*columns), database, "things")
    assert database.read("things").count() == 2


def test_table_and_schema_persist_across_sessions(database, rows):
    append_checked(rows, database, "things")
    reopened_db = reopen_in_new_catalog(database)
    assert reopened_db.read("things").count() == 2
    with pytest.raises(SchemaMismatch):
        append_checked(rows.select("id"), reopened_db, "things")


def test_partitioning_change_is_rejected(database):
    database.table("totals", "word string", {"length": F.length("word")})
    with pytest.raises(SchemaMismatch):
        database.table("totals", "word string")


@pytest.mark.parametrize("name", ["", "_loads", "a.b", "../up", "a`b"])
def test_invalid_table_names_are_rejected(database, name):
    with pytest.raises(ValueError, match="not a valid"):
        database.table(name, "id int")


def test_field_list_defines_schema_and_values(database, rows):
    fields = [
        Field("half", "decimal(4,1)", F.col("id") / 2),
        Field("the names", "array<string>", "array(name)"),
    ]
    write_fields(rows.filter("id = 1"), fields, database, "details")
    result_df = database.read("details")
    assert result_df.dtypes == [
        ("half", "decimal(4,1)"),
        ("the names", "array<string>"),
    ]
    assert collect_tuples(result_df) == [(0.5, ["a"])]


@pytest.mark.parametrize(
    "fields", [[], [Field("a", "int", "id"), Field("A", "int", "id")]]
)
def test_empty_field_list_or_duplicate_names_are_rejected(rows, fields):
    with pytest.raises(ValueError, match="field list"):
        project_fields(rows, fields)
